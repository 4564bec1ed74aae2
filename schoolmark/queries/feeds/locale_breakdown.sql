-- Uses: school_years
WITH locales AS (
    SELECT district_code, first(locale_type ORDER BY row_order) AS locale FROM district_directory GROUP BY ALL
),
kinds AS (SELECT school_code, first(school_type ORDER BY row_order) AS kind FROM school_directory GROUP BY ALL),
described AS (
    SELECT *, unnest(['total', 'by_locale', 'by_type', 'by_both']) AS breakdown
    FROM school_years LEFT JOIN locales USING (district_code) LEFT JOIN kinds USING (school_code)
)
SELECT academic_year, breakdown,
       if(breakdown IN ('by_locale', 'by_both'), coalesce(locale, 'Unknown'), 'All') AS locale_type,
       if(breakdown IN ('by_type', 'by_both'), coalesce(kind, 'Unknown'), 'All') AS school_type,
       count(*) AS n_schools,
       count(*) FILTER (performance_tier IN ('Priority Improvement', 'Turnaround')) AS n_schools_priority,
       avg(achievement_pts) AS avg_achievement_pts, avg(growth_mgp) AS avg_growth_mgp
FROM described
GROUP BY ALL
