-- Uses: school_trend
SELECT academic_year,
       count(*) FILTER (tier_numeric = 1) AS n_turnaround,
       count(*) FILTER (tier_numeric = 2) AS n_priority_improvement,
       count(*) FILTER (tier_numeric = 3) AS n_improvement,
       count(*) FILTER (tier_numeric = 4) AS n_performance,
       count(*) FILTER (tier_numeric = 0) AS n_other
FROM school_trend
GROUP BY academic_year
