-- Uses: fact_performance, school_descriptions, dim_district
SELECT school_code, school_name, district_name, academic_year,
       (ach_pct_pts_earned IS NULL)::INTEGER AS ach_missing,
       (gro_median_sgp IS NULL)::INTEGER AS growth_missing,
       (grad_rate_4yr IS NULL)::INTEGER AS grad_missing,
       (pct_pts_earned_wtd IS NULL)::INTEGER AS composite_missing,
       n_size_flag,
       ach_missing + growth_missing + grad_missing AS total_missing_indicators,
       if(composite_missing = 1, 'Incomplete - No Composite', if(n_size_flag = 1, 'Flag - Small N', 'Complete'))
           AS data_status
FROM fact_performance
JOIN school_descriptions USING (school_code)
JOIN dim_district USING (district_code)
