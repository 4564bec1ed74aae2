-- Uses: anomaly_report, equity_gaps, data_quality
SELECT school_code, district_code, flagged.school_name, yoy_change, zscore, anomaly_direction, ach_gap_frl,
       large_gap_frl + large_gap_ell + large_gap_iep AS n_large_gaps, data_status,
       count(*) OVER (PARTITION BY district_code) AS district_anomalies
FROM anomaly_report AS flagged
LEFT JOIN equity_gaps USING (school_code)
LEFT JOIN data_quality USING (school_code)
WHERE flagged.academic_year = 2024
