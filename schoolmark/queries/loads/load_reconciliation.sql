-- Each input with whether it is in scope, whether it has its codes, and the key that it competes for.
WITH detail AS (
    SELECT *, sch_number IS DISTINCT FROM 'ALL' AS of_school FROM indicator_detail
),
inputs (table_name, in_scope, coded, competes_for) AS (
    SELECT 'dim_district', of_school, dist_number IS NOT NULL, [dist_number] FROM detail
    UNION ALL
    SELECT 'dim_school', of_school, sch_number IS NOT NULL, [sch_number] FROM detail
    UNION ALL
    SELECT 'fact_performance', of_school AND indicator = 'ACH' AND subcategory = 'All Students',
           sch_number IS NOT NULL, [sch_number]
    FROM detail
    UNION ALL
    SELECT 'fact_subgroup',
           of_school AND indicator IN ('ACH', 'GRO') AND subcategory IN (
               'All Students', 'Free/Reduced-Price Lunch Eligible', 'Multilingual Learners',
               'Students with Disabilities', 'Minority Students'
           ),
           sch_number IS NOT NULL, [sch_number, indicator, subcategory]
    FROM detail
    UNION ALL
    SELECT 'fact_district_performance', sch_number = 'ALL' AND subindicator = 'TOTAL',
           dist_number IS NOT NULL, [dist_number]
    FROM indicator_totals
    UNION ALL
    SELECT 'fact_ratings_over_time', unnest(ratings) IS NOT NULL, school_number || district_number IS NOT NULL,
           [school_number, district_number, generate_subscripts(ratings, 1)::VARCHAR]
    FROM (SELECT *, [*COLUMNS('^y20\d\d_final_rating')] AS ratings FROM school_ratings_wide)
    UNION ALL
    SELECT 'fact_ratings_over_time', unnest(ratings) IS NOT NULL, district_number IS NOT NULL,
           [row_order::VARCHAR, generate_subscripts(ratings, 1)::VARCHAR]
    FROM (SELECT *, [*COLUMNS('^y20\d\d_final_rating')] AS ratings FROM district_ratings_wide)
),
counts AS (
    SELECT table_name, count(coded) AS n_input,
           count(coded) FILTER (in_scope IS NOT TRUE) AS n_out_of_scope,
           count(*) FILTER (in_scope AND NOT coded) AS n_missing_code,
           count(*) FILTER (in_scope AND coded) AS n_competing,
           count(DISTINCT competes_for) FILTER (in_scope AND coded) AS n_stored
    FROM unnest([
        'dim_district', 'dim_school', 'fact_performance', 'fact_subgroup', 'fact_district_performance',
        'fact_ratings_over_time'
    ]) AS tables (table_name)
    LEFT JOIN inputs USING (table_name)
    GROUP BY table_name
)
SELECT table_name, n_input, n_out_of_scope, n_missing_code, n_competing - n_stored AS n_repeated, n_stored
FROM counts
