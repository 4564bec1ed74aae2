-- The subgroup fact for both issues of the detail sheet, as published and `repaired`.
-- Uses: detail_values
SELECT DISTINCT ON (reissued, repaired, sch_number, indicator, subcategory)
       reissued, repaired, sch_number AS school_code, 2024 AS academic_year, indicator,
       subcategory AS subgroup, dist_number AS district_code, pct_pts_earn AS ach_pct_pts, ach_mean_ss,
       ach_percentile, gro_median_sgp,
       try_cast(trunc(if(indicator = 'ACH', ach_n_valid, gro_n_valid)) AS INTEGER) AS n_valid,
       rating_final, if(if(repaired, n_valid, ach_n_valid) >= 20, 0, 1) AS n_size_flag
FROM detail_values
WHERE sch_number <> 'ALL'
  AND indicator IN ('ACH', 'GRO')
  AND subcategory IN ('All Students', 'Free/Reduced-Price Lunch Eligible', 'Multilingual Learners',
                      'Students with Disabilities', 'Minority Students')
ORDER BY row_order
