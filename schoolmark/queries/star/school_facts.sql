-- The school fact without its rating, for both issues of the detail sheet, as published and `repaired`.
-- Uses: detail_values, entity_totals
WITH last_rows AS (
    SELECT DISTINCT ON (reissued, repaired, sch_number, indicator, subcategory) *
    FROM detail_values
    WHERE sch_number <> 'ALL' AND subcategory IN ('All Students', '4 YEAR')
    ORDER BY row_order DESC
),
achievement AS (SELECT * FROM last_rows WHERE indicator = 'ACH' AND subcategory = 'All Students'),
growth AS (SELECT * FROM last_rows WHERE indicator = 'GRO' AND subcategory = 'All Students'),
readiness AS (SELECT * FROM last_rows WHERE indicator = 'PWR' AND subcategory = '4 YEAR' AND repaired),
totals AS (SELECT code AS sch_number, * FROM entity_totals WHERE NOT is_district)
SELECT reissued, repaired, sch_number AS school_code, 2024 AS academic_year,
       achievement.dist_number AS district_code,
       achievement.pct_pts_earn AS ach_pct_pts_earned, achievement.ach_mean_ss, achievement.ach_percentile,
       try_cast(trunc(achievement.ach_n_valid) AS INTEGER) AS ach_n_valid,
       growth.gro_median_sgp, try_cast(trunc(growth.gro_n_valid) AS INTEGER) AS gro_n_valid,
       readiness.pwr_grad_rate_4yr AS grad_rate_4yr, readiness.pwr_grad_rate_5yr AS grad_rate_5yr,
       readiness.pwr_rate,
       pct_pts_earned, pct_pts_earned_wtd, pts_earned_wtd, pts_eligible_wtd, NULL::VARCHAR AS rating_final,
       if(try_cast(trunc(achievement.ach_n_valid) AS INTEGER) >= 20, 0, 1) AS n_size_flag
FROM achievement
LEFT JOIN growth USING (reissued, repaired, sch_number)
LEFT JOIN readiness USING (reissued, repaired, sch_number)
LEFT JOIN totals USING (repaired, sch_number)
