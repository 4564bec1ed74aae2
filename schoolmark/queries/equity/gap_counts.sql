-- Uses: equity_gaps
SELECT count(*) AS n_schools,
       count(*) FILTER (large_gap_frl = 1) AS n_large_frl,
       count(*) FILTER (large_gap_ell = 1) AS n_large_ell,
       count(*) FILTER (large_gap_iep = 1) AS n_large_iep
FROM equity_gaps
WHERE ach_all IS NOT NULL
