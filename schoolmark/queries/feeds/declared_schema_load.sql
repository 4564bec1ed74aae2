WITH districts AS (
    SELECT district_code,
           CASE WHEN district_code IS NULL OR district_name IS NULL THEN 'missing_required' END AS fault
    FROM district_directory
),
schools AS (
    SELECT school_code,
           CASE WHEN school_code IS NULL OR school_name IS NULL OR district_code IS NULL THEN 'missing_required'
                WHEN district_code NOT IN (SELECT district_code FROM districts WHERE fault IS NULL) THEN 'orphan'
           END AS fault
    FROM school_directory
),
candidates AS (
    SELECT 'district_directory' AS table_name, [district_code] AS row_key, fault FROM districts
    UNION ALL
    SELECT 'school_directory', [school_code], fault FROM schools
    UNION ALL
    SELECT 'school_indicators', [school_code, academic_year::VARCHAR],
           CASE WHEN school_code IS NULL OR academic_year IS NULL OR district_code IS NULL THEN 'missing_required'
                WHEN district_code NOT IN (SELECT district_code FROM districts WHERE fault IS NULL) THEN 'orphan'
                WHEN school_code NOT IN (SELECT school_code FROM schools WHERE fault IS NULL) THEN 'orphan' END
    FROM school_indicators
    UNION ALL
    SELECT 'subgroup_scores', [school_code, academic_year::VARCHAR, subgroup],
           CASE WHEN school_code IS NULL OR academic_year IS NULL OR subgroup IS NULL THEN 'missing_required'
                WHEN school_code NOT IN (SELECT school_code FROM schools WHERE fault IS NULL) THEN 'orphan' END
    FROM subgroup_scores
)
SELECT table_name, unnest(['missing_required', 'orphan', 'duplicate', 'loaded']) AS outcome,
       unnest([count(*) FILTER (fault = 'missing_required'),
               count(*) FILTER (fault = 'orphan'),
               count(row_key) FILTER (fault IS NULL) - count(DISTINCT row_key) FILTER (fault IS NULL),
               count(DISTINCT row_key) FILTER (fault IS NULL)]) AS row_count
FROM unnest(['district_directory', 'school_directory', 'school_indicators', 'subgroup_scores']) AS t (table_name)
LEFT JOIN candidates USING (table_name)
GROUP BY table_name
