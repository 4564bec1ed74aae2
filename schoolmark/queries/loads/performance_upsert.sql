-- Uses: school_facts
SELECT DISTINCT ON (school_code)
       school_code, academic_year, district_code, ach_pct_pts_earned, ach_mean_ss, ach_percentile, ach_n_valid,
       gro_median_sgp, gro_n_valid, pct_pts_earned_wtd, n_size_flag,
       if(count(*) OVER (PARTITION BY school_code) = 2, 'replaced', if(reissued, 'inserted', 'kept')) AS merge_action
FROM school_facts
WHERE NOT repaired
ORDER BY reissued DESC
