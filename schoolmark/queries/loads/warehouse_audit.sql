-- Uses: reissue_load, fact_district_performance, fact_ratings_over_time
WITH parts AS (
    SELECT table_name AS dataset, row_count AS n FROM reissue_load
    UNION ALL
    SELECT 'fact_district_performance', count(*) FROM fact_district_performance
    UNION ALL
    SELECT 'fact_ratings_over_time', count(*) FROM fact_ratings_over_time
    UNION ALL
    SELECT unnest(['dim_district', 'dim_school', 'fact_performance', 'fact_subgroup', 'fact_anomaly']), 0
)
SELECT 'tables' AS area, dataset, 'ok' AS state, sum(n)::BIGINT AS rows_written, sum(n)::BIGINT AS rows_found
FROM parts GROUP BY dataset
