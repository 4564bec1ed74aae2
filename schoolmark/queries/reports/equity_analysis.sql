-- Uses: equity_report
SELECT * EXCLUDE (school_code, academic_year) FROM equity_report WHERE ach_all IS NOT NULL
