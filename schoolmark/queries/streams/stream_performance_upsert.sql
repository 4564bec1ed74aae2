-- Uses: fact_performance
SELECT school_code, academic_year, district_code, ach_pct_pts_earned, ach_n_valid, gro_median_sgp, gro_n_valid,
       n_size_flag
FROM fact_performance
