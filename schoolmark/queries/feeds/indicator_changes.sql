-- Uses: school_years, weighted_composite
WITH measures AS (
    SELECT school_code, academic_year,
           unnest(['composite', 'achievement', 'growth', 'graduation', 'dropout', 'postsecondary']) AS indicator,
           unnest([composite_score, achievement_pts, growth_mgp, graduation_rate, dropout_rate,
                   postsecondary_rate]) AS current_value
    FROM school_years JOIN weighted_composite USING (school_code, academic_year)
    WHERE academic_year NOT IN (2020, 2021)
),
changes AS (
    SELECT school_code, academic_year, indicator, lag(academic_year) OVER years AS year_from,
           lag(current_value) OVER years AS prior_value, current_value, current_value - prior_value AS yoy_change
    FROM measures
    WINDOW years AS (PARTITION BY school_code, indicator ORDER BY academic_year)
),
scored AS (
    SELECT *, CASE WHEN min(yoy_change) OVER peers < max(yoy_change) OVER peers
                   THEN (yoy_change - avg(yoy_change) OVER peers) / stddev_pop(yoy_change) OVER peers END AS zscore
    FROM changes
    WHERE yoy_change IS NOT NULL
    WINDOW peers AS (PARTITION BY indicator, academic_year)
)
SELECT *, if(round(abs(zscore), 9) >= 2, 1, 0) AS is_anomaly,
       if(is_anomaly = 1, if(yoy_change > 0, 'spike', 'drop'), '') AS anomaly_direction
FROM scored
