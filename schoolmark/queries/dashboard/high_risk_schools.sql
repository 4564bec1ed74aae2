-- Uses: school_report
WITH worst AS (
    SELECT DISTINCT ON (school_code) * FROM school_report WHERE tier_rank IN (1, 2) ORDER BY tier_rank
)
SELECT school_code, school_name, district_code, district_name, performance_tier, composite_score, n_size_flag,
       row_number() OVER (
           PARTITION BY district_code ORDER BY tier_rank, round(composite_score, 6) NULLS LAST, school_code
       )::INTEGER AS risk_rank
FROM worst
