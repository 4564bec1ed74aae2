-- Uses: weighted_composite
SELECT *, achievement_weighted + growth_weighted + graduation_weighted + dropout_weighted + postsecondary_weighted
          AS composite_score
FROM (SELECT district_code, academic_year, avg(COLUMNS('_weighted$')) FROM weighted_composite GROUP BY ALL)
