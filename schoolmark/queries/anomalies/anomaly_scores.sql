-- Uses: school_trend
WITH scored AS (
    SELECT school_code, school_name, district_code, academic_year, pct_pts_earned, yoy_pct_change,
           final_rating, tier_numeric,
           CASE WHEN min(yoy_pct_change) OVER peers < max(yoy_pct_change) OVER peers
                THEN (yoy_pct_change - avg(yoy_pct_change) OVER peers) / stddev_pop(yoy_pct_change) OVER peers
           END AS zscore
    FROM school_trend
    WHERE academic_year >= 2022 AND yoy_pct_change IS NOT NULL
    WINDOW peers AS (PARTITION BY academic_year)
)
SELECT *, if(round(abs(zscore), 9) >= 2, 1, 0) AS is_anomaly,
       if(is_anomaly = 1, if(yoy_pct_change > 0, 'spike', 'drop'), '') AS anomaly_direction
FROM scored
