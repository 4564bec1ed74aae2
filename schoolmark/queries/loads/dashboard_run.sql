-- Uses: district_overview, high_risk_schools, anomaly_report, anomaly_equity_watchlist
WITH page_rows AS (
    SELECT academic_year, district_code, n_schools, avg_score FROM district_overview
    UNION ALL BY NAME
    SELECT 2024 AS academic_year, district_code, school_code, risk_rank FROM high_risk_schools
    UNION ALL BY NAME
    SELECT academic_year, district_code, is_anomaly FROM anomaly_report
    UNION ALL BY NAME
    SELECT 2024 AS academic_year, district_code, n_large_gaps FROM anomaly_equity_watchlist
)
SELECT academic_year, district_code, coalesce(max(n_schools), 0) AS n_schools, max(avg_score) AS avg_score,
       count(risk_rank) AS n_high_risk, max(school_code) FILTER (risk_rank = 1) AS worst_school_code,
       count(is_anomaly) AS n_anomalies, count(*) FILTER (n_large_gaps > 0) AS n_anomalies_with_gap
FROM page_rows
GROUP BY ALL
