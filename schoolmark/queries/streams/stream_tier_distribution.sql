-- Uses: tier_distribution
SELECT * FROM tier_distribution
