-- Uses: school_gaps
WITH gaps AS (
    SELECT district_code, district_name, academic_year, unnest(['FRL', 'ELL', 'IEP']) AS subgroup,
           unnest([ach_gap_frl, ach_gap_ell, ach_gap_iep]) AS gap,
           unnest([large_gap_frl, large_gap_ell, large_gap_iep]) AS is_large
    FROM school_gaps
    WHERE NOT repaired
)
SELECT district_code, district_name, academic_year, subgroup, count(*) AS n_schools, avg(gap) AS avg_gap,
       max(gap) AS max_gap, sum(is_large)::BIGINT AS n_large, 100 * avg(is_large) AS pct_large
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
