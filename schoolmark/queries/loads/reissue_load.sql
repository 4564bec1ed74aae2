-- Uses: performance_upsert, subgroup_insert_ignore, detail_values
WITH actions AS (
    SELECT 'fact_performance' AS table_name, merge_action FROM performance_upsert
    UNION ALL
    SELECT 'fact_subgroup', merge_action FROM subgroup_insert_ignore
    UNION ALL
    SELECT 'dim_school', if(bool_and(reissued), 'inserted', 'kept')
    FROM detail_values WHERE sch_number <> 'ALL' GROUP BY sch_number
    UNION ALL
    SELECT 'dim_district', if(bool_and(reissued), 'inserted', 'kept')
    FROM detail_values WHERE sch_number IS DISTINCT FROM 'ALL' AND dist_number IS NOT NULL GROUP BY dist_number
)
SELECT table_name, merge_action, count(*) AS row_count FROM actions GROUP BY ALL
