-- Uses: fact_ratings_over_time, rating_tiers
SELECT entity_type, district_code, school_code, entity_name, academic_year, final_rating, pct_pts_earned,
       tier_bucket AS tier
FROM fact_ratings_over_time JOIN rating_tiers USING (final_rating)
WHERE academic_year >= 2019
