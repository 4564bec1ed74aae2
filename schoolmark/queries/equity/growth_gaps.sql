-- Uses: fact_subgroup
SELECT school_code, own.subgroup, own.district_code, whole.gro_median_sgp AS mgp_all,
       own.gro_median_sgp AS mgp_subgroup, mgp_all - mgp_subgroup AS growth_gap, own.n_valid,
       if(own.n_valid >= 20, 0, 1) AS n_size_flag
FROM fact_subgroup AS own
JOIN fact_subgroup AS whole USING (school_code, indicator)
WHERE indicator = 'GRO' AND whole.subgroup = 'All Students' AND own.subgroup <> 'All Students'
