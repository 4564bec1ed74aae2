SELECT table_name,
       CASE WHEN sch_number = 'ALL' THEN 'district' WHEN sch_number IS NULL THEN uncoded ELSE 'school' END
           AS entity_level,
       count(*) AS row_count, count(DISTINCT dist_number) AS n_districts
FROM (
    SELECT 'indicator_detail' AS table_name, 'school' AS uncoded, sch_number, dist_number FROM indicator_detail
    UNION ALL
    SELECT 'indicator_totals', 'dropped', sch_number, dist_number FROM indicator_totals
)
GROUP BY ALL
