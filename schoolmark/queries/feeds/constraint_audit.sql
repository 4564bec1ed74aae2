WITH checks AS (
    SELECT 'district_directory' AS table_name, row_order, [
        ('not_null', 'district_code', district_code IS NULL),
        ('not_null', 'district_name', district_name IS NULL),
        ('unique', 'district_code',
         district_code IS NOT NULL AND row_order > min(row_order) OVER (PARTITION BY district_code))
    ] AS results
    FROM district_directory
    UNION ALL
    SELECT 'school_directory', row_order, [
        ('not_null', 'school_code', school_code IS NULL),
        ('not_null', 'school_name', school_name IS NULL),
        ('not_null', 'district_code', district_code IS NULL),
        ('unique', 'school_code',
         school_code IS NOT NULL AND row_order > min(row_order) OVER (PARTITION BY school_code)),
        ('foreign_key', 'district_code', district_code IS NOT NULL
         AND (district_code IN (SELECT district_code FROM district_directory)) IS NOT TRUE)
    ]
    FROM school_directory
    UNION ALL
    SELECT 'school_indicators', row_order, [
        ('not_null', 'school_code', school_code IS NULL),
        ('not_null', 'academic_year', academic_year IS NULL),
        ('not_null', 'district_code', district_code IS NULL),
        ('unique', 'school_code,academic_year', school_code IS NOT NULL AND academic_year IS NOT NULL
         AND row_order > min(row_order) OVER (PARTITION BY school_code, academic_year)),
        ('foreign_key', 'district_code', district_code IS NOT NULL
         AND (district_code IN (SELECT district_code FROM district_directory)) IS NOT TRUE),
        ('foreign_key', 'school_code', school_code IS NOT NULL
         AND (school_code IN (SELECT school_code FROM school_directory)) IS NOT TRUE)
    ]
    FROM school_indicators
    UNION ALL
    SELECT 'subgroup_scores', row_order, [
        ('not_null', 'school_code', school_code IS NULL),
        ('not_null', 'academic_year', academic_year IS NULL),
        ('not_null', 'subgroup', subgroup IS NULL),
        ('unique', 'school_code,academic_year,subgroup',
         school_code IS NOT NULL AND academic_year IS NOT NULL AND subgroup IS NOT NULL
         AND row_order > min(row_order) OVER (PARTITION BY school_code, academic_year, subgroup)),
        ('foreign_key', 'school_code', school_code IS NOT NULL
         AND (school_code IN (SELECT school_code FROM school_directory)) IS NOT TRUE)
    ]
    FROM subgroup_scores
)
SELECT table_name, row_order, result[1] AS rule_name, result[2] AS column_name
FROM (SELECT table_name, row_order, unnest(results) AS result FROM checks)
WHERE result[3]
