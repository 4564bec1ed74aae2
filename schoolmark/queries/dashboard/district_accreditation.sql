-- Uses: district_rating_cells, rating_tiers
WITH classed AS (
    SELECT DISTINCT ON (district_code, academic_year)
           district_code, academic_year, district_name, final_rating,
           ltrim(translate(final_rating, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS folded,
           CASE WHEN tier_label <> 'Other' THEN tier_label
                WHEN starts_with(folded, 'accredited w/ distinction') THEN 'Accredited w/ Distinction'
                WHEN starts_with(folded, 'accredited') THEN 'Accredited'
                ELSE 'Other' END AS accreditation_class
    FROM district_rating_cells JOIN rating_tiers USING (final_rating)
    WHERE district_code IS NOT NULL
    ORDER BY row_order, source_column
)
SELECT * EXCLUDE (folded), count(*) OVER (PARTITION BY academic_year, accreditation_class) AS class_districts,
       100 * class_districts / count(*) OVER (PARTITION BY academic_year) AS pct_of_year
FROM classed
