-- Uses: fact_performance_repaired, school_descriptions, dim_district
SELECT school_code, district_code, school_name, district_name, emh_type, academic_year,
       ach_pct_pts_earned AS ach_score, ach_mean_ss AS ach_mean_scale_score, ach_percentile,
       ach_n_valid AS ach_students_tested, gro_median_sgp AS growth_mgp, gro_n_valid AS growth_n_valid,
       grad_rate_4yr AS graduation_rate_4yr, grad_rate_5yr AS graduation_rate_5yr,
       pwr_rate AS postsecondary_rate, pct_pts_earned_wtd AS composite_pct_wtd, rating_final,
       if(growth_mgp > 55 AND ach_percentile < 40, 1, 0) AS growth_bright_spot,
       if(growth_mgp < 40 AND ach_percentile > 60, 1, 0) AS achievement_without_growth
FROM fact_performance_repaired
JOIN school_descriptions USING (school_code)
JOIN dim_district USING (district_code)
