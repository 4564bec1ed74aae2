-- Uses: school_history, rating_tiers
SELECT academic_year, tier_bucket AS tier, count(*) AS n
FROM school_history
JOIN rating_tiers USING (final_rating)
GROUP BY ALL
ORDER BY ALL
