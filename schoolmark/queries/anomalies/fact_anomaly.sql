-- Uses: anomaly_scores
SELECT school_code, district_code, 'composite' AS indicator, academic_year AS year_to,
       school_name AS entity_name, 'SCHOOL' AS entity_type, NULL::INTEGER AS year_from,
       NULL::DOUBLE AS value_from, pct_pts_earned AS value_to, yoy_pct_change AS yoy_change,
       zscore, is_anomaly, anomaly_direction
FROM anomaly_scores
