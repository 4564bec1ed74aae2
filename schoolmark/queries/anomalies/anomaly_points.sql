-- Uses: anomaly_scores
SELECT school_code, district_code, pct_pts_earned, yoy_pct_change,
       if(is_anomaly = 1, anomaly_direction, 'normal') AS point_class
FROM anomaly_scores
WHERE academic_year = 2024
