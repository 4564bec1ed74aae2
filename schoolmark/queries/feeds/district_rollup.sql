-- Uses: school_years
SELECT district_code, academic_year,
       avg(achievement_pts) AS avg_achievement_pts, avg(growth_mgp) AS avg_growth_mgp,
       avg(graduation_rate) AS avg_graduation_rate, avg(dropout_rate) AS avg_dropout_rate,
       avg(postsecondary_rate) AS avg_postsecondary_rate, count(*) AS n_schools,
       count(*) FILTER (performance_tier IN ('Priority Improvement', 'Turnaround')) AS n_schools_priority,
       avg(if(performance_tier IN ('Performance', 'Accredited', 'Accredited w/ Distinction'), 100, 0))
           AS pct_schools_meeting
FROM school_years
GROUP BY district_code, academic_year
