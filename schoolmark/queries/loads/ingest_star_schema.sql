-- Uses: dim_district, dim_school, fact_performance, fact_subgroup, fact_ratings_over_time
SELECT 'dim_district' AS table_name, count(*) AS row_count FROM dim_district
UNION ALL SELECT 'dim_school', count(*) FROM dim_school
UNION ALL SELECT 'fact_performance', count(*) FROM fact_performance
UNION ALL SELECT 'fact_subgroup', count(*) FROM fact_subgroup
UNION ALL SELECT 'fact_ratings_over_time', count(*) FROM fact_ratings_over_time
