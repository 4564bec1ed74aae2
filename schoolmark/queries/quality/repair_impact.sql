-- Uses: fact_performance, fact_performance_repaired
WITH cells AS (
    SELECT school_code, repaired,
           unnest(['ach_pct_pts_earned', 'ach_percentile', 'grad_rate_4yr', 'grad_rate_5yr', 'pwr_rate',
                   'pct_pts_earned', 'pct_pts_earned_wtd', 'rating_final']) AS column_name,
           unnest([ach_pct_pts_earned, ach_percentile, grad_rate_4yr, grad_rate_5yr, pwr_rate,
                   pct_pts_earned, pct_pts_earned_wtd]::VARCHAR[] || [rating_final]) AS content
    FROM (SELECT false AS repaired, * FROM fact_performance UNION ALL SELECT true, * FROM fact_performance_repaired)
),
pairs AS (
    SELECT column_name, school_code, max(content) FILTER (NOT repaired) AS was, max(content) FILTER (repaired) AS now
    FROM cells
    GROUP BY column_name, school_code
)
SELECT column_name,
       count(*) FILTER (was IS NULL AND now IS NOT NULL) AS n_filled,
       count(*) FILTER (was IS NOT NULL AND was IS DISTINCT FROM now) AS n_changed,
       count(school_code) - n_filled - n_changed AS n_unchanged
FROM unnest(['ach_pct_pts_earned', 'ach_percentile', 'grad_rate_4yr', 'grad_rate_5yr', 'pwr_rate',
             'pct_pts_earned', 'pct_pts_earned_wtd', 'rating_final']) AS repairable (column_name)
LEFT JOIN pairs USING (column_name)
GROUP BY column_name
