-- Uses: school_history, rating_tiers
SELECT school_code, entity_name AS school_name, district_code, academic_year, final_rating, pct_pts_earned,
       tier_rank AS tier_numeric,
       pct_pts_earned - lag(pct_pts_earned) OVER ratings AS yoy_pct_change,
       lag(final_rating) OVER ratings AS prior_rating
FROM school_history
JOIN rating_tiers USING (final_rating)
WINDOW ratings AS (PARTITION BY school_code ORDER BY academic_year, district_code)
