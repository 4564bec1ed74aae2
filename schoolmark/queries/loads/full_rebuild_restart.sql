-- Uses: ingest_star_schema, fact_district_performance, fact_anomaly, analysis_run
SELECT 'table' AS output_kind, table_name AS output_name, row_count FROM ingest_star_schema
UNION ALL SELECT 'table', 'fact_district_performance', count(*) FROM fact_district_performance
UNION ALL SELECT 'table', 'fact_anomaly', count(*) FROM fact_anomaly
UNION ALL SELECT 'export', export_name, row_count FROM analysis_run
