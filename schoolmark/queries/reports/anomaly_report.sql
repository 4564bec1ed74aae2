-- Uses: anomaly_scores
SELECT school_code, school_name, district_code, academic_year, pct_pts_earned AS composite_score,
       yoy_pct_change AS yoy_change, zscore, is_anomaly, anomaly_direction
FROM anomaly_scores
WHERE is_anomaly = 1
