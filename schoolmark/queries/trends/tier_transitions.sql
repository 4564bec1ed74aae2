-- Uses: school_trend, rating_tiers
SELECT academic_year, earlier.tier_bucket AS from_tier, later.tier_bucket AS to_tier, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY academic_year, from_tier) AS pct_of_from
FROM school_trend
JOIN rating_tiers AS later USING (final_rating)
JOIN rating_tiers AS earlier ON earlier.final_rating = prior_rating
GROUP BY academic_year, from_tier, to_tier
