-- Uses: tier_distribution
WITH cells AS (
    SELECT academic_year, unnest((SELECT list(DISTINCT tier) FROM tier_distribution)) AS tier, total
    FROM (SELECT academic_year, sum(n) AS total FROM tier_distribution GROUP BY academic_year)
)
SELECT academic_year, tier,
       list_position(['Performance', 'Improvement', 'Priority Improvement', 'Turnaround', 'Other/Insufficient'],
                     tier) AS tier_position,
       coalesce(counted.n, 0) AS n, coalesce(counted.n, 0) / total * 100 AS pct_of_year
FROM cells
LEFT JOIN tier_distribution AS counted USING (academic_year, tier)
ORDER BY academic_year, tier_position
