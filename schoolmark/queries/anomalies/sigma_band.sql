-- Uses: anomaly_scores
SELECT 2024 AS academic_year, count(*) AS n, avg(yoy_pct_change) AS mean_change,
       stddev_samp(yoy_pct_change) AS sd_change,
       mean_change - 2 * sd_change AS band_low, mean_change + 2 * sd_change AS band_high
FROM anomaly_scores
WHERE anomaly_scores.academic_year = 2024
