-- Uses: school_years
SELECT school_code, academic_year, district_code,
       0.30 * achievement_pts AS achievement_weighted,
       0.30 * growth_mgp AS growth_weighted,
       0.20 * graduation_rate AS graduation_weighted,
       0.10 * (100 - dropout_rate) AS dropout_weighted,
       0.10 * postsecondary_rate AS postsecondary_weighted,
       achievement_weighted + growth_weighted + graduation_weighted + dropout_weighted + postsecondary_weighted
           AS composite_score,
       (achievement_pts IS NULL)::INTEGER AS achievement_missing,
       (growth_mgp IS NULL)::INTEGER AS growth_missing,
       (graduation_rate IS NULL)::INTEGER AS graduation_missing
FROM school_years
