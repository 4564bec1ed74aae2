-- Uses: school_trend, anomaly_scores, fact_performance, dim_school, dim_district, rating_tiers
WITH years AS (
    SELECT school_code, district_code, academic_year FROM school_trend
    UNION
    SELECT school_code, district_code, academic_year FROM fact_performance WHERE district_code IS NOT NULL
)
SELECT years.*, s.school_name, d.district_name, t.final_rating, coalesce(tier_label, 'Other') AS performance_tier,
       t.pct_pts_earned AS rating_score, t.yoy_pct_change, a.is_anomaly,
       f.ach_pct_pts_earned, f.gro_median_sgp, f.pct_pts_earned_wtd AS composite_score, f.n_size_flag
FROM years
LEFT JOIN school_trend AS t USING (school_code, district_code, academic_year)
LEFT JOIN anomaly_scores AS a USING (school_code, district_code, academic_year)
LEFT JOIN fact_performance AS f USING (school_code, district_code, academic_year)
LEFT JOIN dim_school AS s ON s.school_code = years.school_code
LEFT JOIN dim_district AS d ON d.district_code = years.district_code
LEFT JOIN rating_tiers ON rating_tiers.final_rating = t.final_rating
