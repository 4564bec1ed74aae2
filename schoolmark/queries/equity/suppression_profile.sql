-- Uses: fact_subgroup
SELECT district_code, indicator, subgroup, count(*) AS n_schools,
       count(*) - count(if(indicator = 'ACH', ach_pct_pts, gro_median_sgp)) AS n_missing,
       count(*) FILTER (n_valid IS NULL OR n_valid < 20) AS n_small,
       100 * n_missing / n_schools AS pct_missing
FROM fact_subgroup
WHERE district_code IS NOT NULL
GROUP BY district_code, indicator, subgroup
