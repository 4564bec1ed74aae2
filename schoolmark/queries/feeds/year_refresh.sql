-- Uses: indicator_rows
SELECT DISTINCT ON (school_code, academic_year)
       school_code, academic_year, district_code, row_order, achievement_pts, growth_mgp, performance_tier
FROM indicator_rows
ORDER BY if(academic_year = 2023, -row_order, row_order)
