-- Uses: school_trend
WITH years AS (
    SELECT school_code, academic_year, min(tier_numeric) AS worst,
           lag(academic_year) OVER (PARTITION BY school_code ORDER BY academic_year) AS year_before
    FROM school_trend
    WHERE tier_numeric IN (1, 2)
    GROUP BY school_code, academic_year
),
runs AS (
    SELECT *, max(academic_year) FILTER (year_before IS DISTINCT FROM academic_year - 1)
                  OVER (PARTITION BY school_code ORDER BY academic_year) AS first_year
    FROM years
)
SELECT school_code, first_year, max(academic_year) AS last_year, count(*)::INTEGER AS n_years,
       (count(*) FILTER (worst = 1))::INTEGER AS turnaround_years, if(last_year = 2024, 1, 0) AS is_current
FROM runs
GROUP BY school_code, first_year
