WITH RECURSIVE listings AS (
    SELECT DISTINCT school_number, district_number
    FROM school_ratings_wide
    WHERE school_number IS NOT NULL AND district_number IS NOT NULL
),
links AS (
    SELECT DISTINCT unnest([district_number, lowest]) AS here, unnest([lowest, district_number]) AS there
    FROM (SELECT district_number, min(district_number) OVER (PARTITION BY school_number) AS lowest FROM listings)
),
reach (district_number, reached) AS (
    SELECT DISTINCT district_number, district_number FROM listings
    UNION
    SELECT there, reached FROM reach JOIN links ON here = district_number WHERE reached < there
),
members AS (SELECT district_number, min(reached) AS family_code FROM reach GROUP BY district_number),
families AS (
    SELECT family_code, count(DISTINCT district_number) AS family_districts,
           count(DISTINCT school_number) AS family_schools
    FROM members JOIN listings USING (district_number)
    GROUP BY family_code
)
SELECT district_number AS district_code, family_code, family_districts, family_schools
FROM members JOIN families USING (family_code)
