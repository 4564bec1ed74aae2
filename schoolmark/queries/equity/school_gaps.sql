-- Each school's achievement gaps, as published and `repaired`.
-- Uses: subgroup_facts, school_descriptions, dim_district
WITH facts AS (SELECT * FROM subgroup_facts WHERE NOT reissued),
scores AS (
    SELECT repaired, school_code,
           map_from_entries(list((subgroup, ach_pct_pts)) FILTER (indicator = 'ACH')) AS score,
           max(gro_median_sgp) FILTER (indicator = 'GRO' AND subgroup = 'All Students') AS growth
    FROM facts
    GROUP BY repaired, school_code
)
SELECT repaired, district_code, school_code, school_name, district_name, academic_year,
       ach_pct_pts AS ach_all, if(repaired, growth, gro_median_sgp) AS mgp_all,
       score['Free/Reduced-Price Lunch Eligible'] AS ach_frl, ach_all - ach_frl AS ach_gap_frl,
       score['Multilingual Learners'] AS ach_ell, ach_all - ach_ell AS ach_gap_ell,
       score['Students with Disabilities'] AS ach_iep, ach_all - ach_iep AS ach_gap_iep,
       if(ach_gap_frl > 20, 1, 0) AS large_gap_frl,
       if(ach_gap_ell > 20, 1, 0) AS large_gap_ell,
       if(ach_gap_iep > 25, 1, 0) AS large_gap_iep
FROM facts
JOIN scores USING (repaired, school_code)
JOIN school_descriptions USING (school_code)
JOIN dim_district USING (district_code)
WHERE indicator = 'ACH' AND subgroup = 'All Students'
