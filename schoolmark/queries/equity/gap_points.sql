-- Uses: equity_gaps
SELECT school_code, ach_all, ach_gap_frl, large_gap_frl
FROM equity_gaps
WHERE ach_all IS NOT NULL AND ach_gap_frl IS NOT NULL
