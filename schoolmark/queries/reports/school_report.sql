-- Uses: school_performance
SELECT school_code, school_name, district_code, district_name, emh_type, charter_yn, ach_pct_pts_earned,
       ach_mean_ss, ach_percentile, ach_n_valid, gro_median_sgp, grad_rate_4yr, pwr_rate,
       pct_pts_earned_wtd AS composite_score, final_rating, performance_tier, tier_rank, n_size_flag
FROM school_performance
