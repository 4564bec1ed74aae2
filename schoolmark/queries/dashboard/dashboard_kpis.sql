-- Uses: school_trend, anomaly_report, district_rating_cells
WITH districts AS (
    SELECT academic_year, count(DISTINCT district_code) AS n_rated
    FROM district_rating_cells
    WHERE district_code IS NOT NULL AND academic_year >= 2019
    GROUP BY academic_year
)
SELECT academic_year, count(school_code) AS n_schools, coalesce(max(n_rated), 0) AS n_districts,
       avg(pct_pts_earned) AS avg_score, avg(100 * (tier_numeric = 4)::INTEGER) AS pct_performance,
       count(*) FILTER (tier_numeric IN (1, 2)) AS n_concern, count(is_anomaly) AS n_anomalies
FROM school_trend
LEFT JOIN anomaly_report USING (school_code, district_code, academic_year)
FULL JOIN districts USING (academic_year)
GROUP BY academic_year
