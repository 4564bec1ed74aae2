-- Uses: fact_subgroup
SELECT school_code, own.subgroup, whole.ach_pct_pts AS ach_all, own.ach_pct_pts AS ach_subgroup,
       ach_all - ach_subgroup AS ach_gap
FROM fact_subgroup AS own
JOIN fact_subgroup AS whole USING (school_code, indicator)
WHERE indicator = 'ACH'
  AND whole.subgroup = 'All Students'
  AND ach_gap > CASE own.subgroup WHEN 'Free/Reduced-Price Lunch Eligible' THEN 20
                                  WHEN 'Multilingual Learners' THEN 20
                                  WHEN 'Students with Disabilities' THEN 25 END
