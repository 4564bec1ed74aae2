-- Uses: fact_performance_repaired, school_descriptions, dim_district, rating_tiers
SELECT school_code, district_code, school_name, district_name, emh_type, charter_yn, academic_year,
       ach_pct_pts_earned, ach_mean_ss, ach_percentile, ach_n_valid, gro_median_sgp, gro_n_valid,
       grad_rate_4yr, pwr_rate, pct_pts_earned, pct_pts_earned_wtd, pts_earned_wtd, pts_eligible_wtd,
       rating_final, coalesce(tier_label, 'Other') AS performance_tier, coalesce(tier_rank, 0) AS tier_rank,
       n_size_flag
FROM fact_performance_repaired
JOIN school_descriptions USING (school_code)
JOIN dim_district USING (district_code)
LEFT JOIN rating_tiers ON final_rating = rating_final
