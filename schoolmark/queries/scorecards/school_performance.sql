-- Uses: fact_performance, school_descriptions, dim_district, school_history, rating_tiers
WITH ratings AS (
    SELECT school_code, academic_year, final_rating, pct_pts_earned AS rot_pct_pts_earned, tier_label, tier_rank
    FROM school_history JOIN rating_tiers USING (final_rating)
)
SELECT school_code, district_code, school_name, district_name, emh_type, charter_yn, academic_year,
       ach_pct_pts_earned, ach_mean_ss, ach_percentile, ach_n_valid, gro_median_sgp, gro_n_valid,
       grad_rate_4yr, pwr_rate, pct_pts_earned, pct_pts_earned_wtd, pts_earned_wtd, pts_eligible_wtd,
       final_rating, rot_pct_pts_earned, coalesce(tier_label, 'Other') AS performance_tier,
       coalesce(tier_rank, 0) AS tier_rank, n_size_flag
FROM fact_performance
JOIN school_descriptions USING (school_code)
JOIN dim_district USING (district_code)
LEFT JOIN ratings USING (school_code, academic_year)
