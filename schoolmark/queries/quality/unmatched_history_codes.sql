-- Uses: fact_ratings_over_time, dim_school, dim_district
WITH known AS (
    SELECT 'SCHOOL' AS entity_type, school_code AS entity_code FROM dim_school
    UNION ALL
    SELECT 'DISTRICT', district_code FROM dim_district
),
rated AS (
    SELECT entity_type, coalesce(school_code, district_code) AS entity_code, count(*) AS history_rows,
           max(academic_year) AS last_year
    FROM fact_ratings_over_time
    GROUP BY ALL
),
strays AS (SELECT * FROM rated ANTI JOIN known USING (entity_type, entity_code))
SELECT strays.*, count(known.entity_code) AS n_candidates,
       if(n_candidates = 1, min(known.entity_code), NULL) AS suggested_code
FROM strays
LEFT JOIN known ON known.entity_type = strays.entity_type
               AND ltrim(trim(known.entity_code, ' '), '0') = ltrim(trim(strays.entity_code, ' '), '0')
GROUP BY ALL
