-- Uses: tier_distribution, equity_analysis, school_report, district_report, ratings_report
-- Uses: anomaly_report, equity_report, quality_report, summary_stats
SELECT 'trend_rating_distribution' AS export_name, count(*) AS row_count, 3 AS column_count FROM tier_distribution
UNION ALL SELECT 'equity_gaps', count(*), 12 FROM equity_analysis
UNION ALL SELECT 'schools_2024', count(*), 18 FROM school_report
UNION ALL SELECT 'districts_2024', count(*), 9 FROM district_report
UNION ALL SELECT 'ratings_over_time', count(*), 8 FROM ratings_report
UNION ALL SELECT 'anomaly_flags', count(*), 9 FROM anomaly_report
UNION ALL SELECT 'equity_gaps_export', count(*), 14 FROM equity_report
UNION ALL SELECT 'data_quality', count(*), 9 FROM quality_report
UNION ALL SELECT 'summary_stats', count(*), 2 FROM summary_stats
