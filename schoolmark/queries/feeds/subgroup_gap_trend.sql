WITH scores AS (
    SELECT DISTINCT ON (school_code, academic_year, subgroup)
           school_code, academic_year, subgroup, n_students,
           if(isfinite(achievement_pts), achievement_pts, NULL) AS score
    FROM subgroup_scores
    ORDER BY row_order
),
gaps AS (
    SELECT own.*, whole.score - own.score AS ach_gap
    FROM scores AS own JOIN scores AS whole USING (school_code, academic_year)
    WHERE whole.subgroup = 'All' AND own.subgroup <> 'All'
)
SELECT school_code, subgroup, academic_year, ach_gap, lag(academic_year) OVER years AS prior_year,
       ach_gap - lag(ach_gap) OVER years AS gap_change,
       CASE WHEN subgroup IN ('FRL', 'ELL') THEN if(ach_gap > 20, 1, 0)
            WHEN subgroup = 'IEP' THEN if(ach_gap > 25, 1, 0) END AS large_gap,
       if(n_students >= 20, 0, 1) AS n_size_flag
FROM gaps
WINDOW years AS (PARTITION BY school_code, subgroup ORDER BY academic_year)
