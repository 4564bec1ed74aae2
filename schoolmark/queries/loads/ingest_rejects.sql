SELECT 'indicator_detail' AS table_name, row_order,
       if(sch_number IS NULL, 'sch_number', 'dist_number') AS missing_column
FROM indicator_detail
WHERE sch_number IS NULL OR (sch_number = 'ALL' AND dist_number IS NULL)
UNION ALL
SELECT 'indicator_totals', row_order, if(sch_number IS NULL, 'sch_number', 'dist_number')
FROM indicator_totals
WHERE sch_number IS NULL OR (sch_number = 'ALL' AND dist_number IS NULL)
UNION ALL
SELECT 'school_ratings_wide', row_order, if(school_number IS NULL, 'school_number', 'district_number')
FROM school_ratings_wide
WHERE school_number IS NULL OR district_number IS NULL
UNION ALL
SELECT 'district_ratings_wide', row_order, 'district_number'
FROM district_ratings_wide
WHERE district_number IS NULL
