-- Uses: school_history, district_rating_cells
SELECT * FROM school_history
UNION ALL BY NAME
SELECT 'DISTRICT' AS entity_type, district_code, academic_year, district_name AS entity_name, final_rating
FROM district_rating_cells
WHERE district_code IS NOT NULL
