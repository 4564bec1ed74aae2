-- Uses: school_years
SELECT school_code, academic_year, achievement_pts, lag(academic_year) OVER years AS prior_year,
       achievement_pts - lag(achievement_pts) OVER years AS yoy_change
FROM school_years
WINDOW years AS (PARTITION BY school_code ORDER BY academic_year)
