-- Uses: district_profiles, fact_performance_repaired
WITH eligible AS (
    SELECT *, lower(rating_final) AS rating FROM fact_performance_repaired WHERE n_size_flag = 0
)
SELECT district_code, district_name, 2024 AS academic_year, district_rating,
       composite_score AS composite_pct_wtd, enrollment, pct_frl, pct_minority, pct_el, pct_iep,
       count(school_code) AS total_schools,
       count(*) FILTER (contains(rating, 'turnaround')) AS n_turnaround,
       count(*) FILTER (contains(rating, 'priority improvement')) AS n_priority_improvement,
       count(*) FILTER (contains(rating, 'improvement') AND NOT contains(rating, 'priority')) AS n_improvement,
       count(*) FILTER (contains(rating, 'performance')) AS n_performance,
       round(avg(ach_pct_pts_earned)::DECIMAL(38, 9), 1)::DOUBLE AS avg_ach_pct,
       round(avg(gro_median_sgp)::DECIMAL(38, 9), 1)::DOUBLE AS avg_mgp,
       round(avg(grad_rate_4yr)::DECIMAL(38, 9), 1)::DOUBLE AS avg_grad_rate,
       round(avg(pct_pts_earned_wtd)::DECIMAL(38, 9), 1)::DOUBLE AS avg_school_composite,
       round((100 * n_performance / nullif(total_schools, 0))::DECIMAL(38, 9), 1)::DOUBLE
           AS pct_schools_at_performance
FROM district_profiles
LEFT JOIN eligible USING (district_code)
WHERE NOT repaired
GROUP BY ALL
