-- Uses: indicator_changes
SELECT * EXCLUDE (is_anomaly) FROM indicator_changes WHERE is_anomaly = 1
