SELECT DISTINCT ON (dist_number)
       dist_number AS district_code, dist_name AS district_name,
       NULL::VARCHAR AS setting, NULL::VARCHAR AS region
FROM indicator_detail
WHERE dist_number IS NOT NULL AND sch_number IS DISTINCT FROM 'ALL'
ORDER BY row_order
