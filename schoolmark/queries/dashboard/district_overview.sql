-- Uses: school_trend, district_rating_cells
WITH own_ratings AS (
    SELECT district_code, academic_year, first(final_rating ORDER BY row_order, source_column) AS district_rating
    FROM district_rating_cells
    WHERE district_code IS NOT NULL
    GROUP BY ALL
)
SELECT district_code, academic_year, district_rating, count(school_code) AS n_schools,
       count(*) FILTER (tier_numeric = 4) AS n_performance,
       count(*) FILTER (tier_numeric = 3) AS n_improvement,
       count(*) FILTER (tier_numeric = 2) AS n_priority_improvement,
       count(*) FILTER (tier_numeric = 1) AS n_turnaround,
       count(*) FILTER (tier_numeric = 0) AS n_other,
       avg(pct_pts_earned) AS avg_score
FROM own_ratings FULL JOIN school_trend USING (district_code, academic_year)
GROUP BY ALL
