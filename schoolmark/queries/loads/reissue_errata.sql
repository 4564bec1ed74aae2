-- Uses: school_facts, subgroup_facts
WITH loads AS (SELECT unnest([false, true]) AS is_after),
scorecards AS (
    SELECT DISTINCT ON (is_after, school_code) *, pct_pts_earned_wtd AS composite_score
    FROM school_facts JOIN loads ON is_after OR NOT reissued
    WHERE NOT repaired
    ORDER BY reissued DESC
),
group_scores AS (
    SELECT DISTINCT ON (is_after, school_code, subgroup) *
    FROM subgroup_facts JOIN loads ON is_after OR NOT reissued
    WHERE NOT repaired AND indicator = 'ACH'
    ORDER BY reissued
),
gaps AS (
    SELECT is_after, school_code, max(ach_pct_pts) FILTER (subgroup = 'All Students') AS ach_all,
           max(ach_pct_pts) FILTER (subgroup = 'Free/Reduced-Price Lunch Eligible') AS ach_frl,
           max(ach_pct_pts) FILTER (subgroup = 'Multilingual Learners') AS ach_ell,
           max(ach_pct_pts) FILTER (subgroup = 'Students with Disabilities') AS ach_iep,
           ach_all - ach_frl AS ach_gap_frl, ach_all - ach_ell AS ach_gap_ell, ach_all - ach_iep AS ach_gap_iep,
           if(ach_gap_frl > 20, 1, 0) AS large_gap_frl, if(ach_gap_ell > 20, 1, 0) AS large_gap_ell,
           if(ach_gap_iep > 25, 1, 0) AS large_gap_iep
    FROM group_scores
    GROUP BY is_after, school_code
    HAVING count(district_code) FILTER (subgroup = 'All Students') = 1
),
figures AS (
    UNPIVOT (
        SELECT is_after, school_code, ach_pct_pts_earned, ach_mean_ss, ach_percentile, ach_n_valid, gro_median_sgp,
               composite_score, n_size_flag
        FROM scorecards
        WHERE district_code IS NOT NULL
        UNION ALL BY NAME
        SELECT * FROM gaps
    ) ON COLUMNS(* EXCLUDE (is_after, school_code)) INTO NAME measure VALUE figure
)
SELECT school_code, measure,
       max(figure) FILTER (NOT is_after) AS value_before, max(figure) FILTER (is_after) AS value_after,
       CASE WHEN value_before IS NULL THEN 'added' WHEN value_after IS NULL THEN 'withdrawn' ELSE 'revised' END
           AS change_type
FROM figures
GROUP BY school_code, measure
HAVING count(figure) = 1 OR max(figure) - min(figure) > 1e-9
