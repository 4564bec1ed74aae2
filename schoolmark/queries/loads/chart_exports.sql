-- Uses: tier_share, concern_trend, anomaly_points, change_histogram, sigma_band, subgroup_means, gap_points
SELECT 'chart_tier_share' AS export_name, count(*) AS row_count, 5 AS column_count FROM tier_share
UNION ALL SELECT 'chart_concern_trend', count(*), 6 FROM concern_trend
UNION ALL SELECT 'chart_anomaly_points', count(*), 5 FROM anomaly_points
UNION ALL SELECT 'chart_change_histogram', count(*), 4 FROM change_histogram
UNION ALL SELECT 'chart_sigma_band', count(*), 6 FROM sigma_band
UNION ALL SELECT 'chart_subgroup_means', count(*), 3 FROM subgroup_means
UNION ALL SELECT 'chart_gap_points', count(*), 4 FROM gap_points
