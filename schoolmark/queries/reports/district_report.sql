-- Uses: district_profiles, district_rating_cells
WITH ratings AS (SELECT district_code, final_rating FROM district_rating_cells WHERE academic_year = 2024)
SELECT district_code, district_name, final_rating AS district_rating, NULL::DOUBLE AS composite_score,
       enrollment, pct_frl, pct_minority, pct_el, pct_iep
FROM district_profiles LEFT JOIN ratings USING (district_code)
WHERE NOT repaired
