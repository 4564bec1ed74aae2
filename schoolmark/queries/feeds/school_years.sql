-- The last of those rows per school and year.
-- Uses: indicator_rows
SELECT DISTINCT ON (school_code, academic_year) * FROM indicator_rows ORDER BY row_order DESC
