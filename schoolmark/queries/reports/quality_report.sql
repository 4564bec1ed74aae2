-- Uses: data_quality
SELECT * EXCLUDE (composite_missing, total_missing_indicators) FROM data_quality
