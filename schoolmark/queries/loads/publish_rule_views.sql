-- Uses: school_performance_stored_rating, indicator_breakdown, data_quality, district_summary
-- Uses: school_trend, equity_gaps
SELECT 'v_school_performance' AS view_name, count(*) AS row_count, 23 AS column_count
FROM school_performance_stored_rating
UNION ALL SELECT 'v_indicator_breakdown', count(*), 19 FROM indicator_breakdown
UNION ALL SELECT 'v_data_quality', count(*), 11 FROM data_quality
UNION ALL SELECT 'v_district_summary', count(*), 20 FROM district_summary
UNION ALL SELECT 'v_school_trend', count(*), 9 FROM school_trend
UNION ALL SELECT 'v_equity_gaps', count(*), 15 FROM equity_gaps
