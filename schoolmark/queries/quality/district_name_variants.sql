SELECT dist_number AS district_code, dist_name AS district_name, count(*) AS row_count,
       min(row_order) AS first_row_order,
       (rank() OVER (PARTITION BY dist_number ORDER BY min(row_order)) = 1)::INTEGER AS is_kept
FROM indicator_detail
WHERE dist_number IS NOT NULL AND sch_number IS DISTINCT FROM 'ALL'
GROUP BY dist_number, dist_name
