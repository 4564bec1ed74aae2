-- The school rows of the rating history.
-- Uses: school_rating_cells, rescale_history_scores
SELECT DISTINCT ON (school_code, district_code, academic_year)
       'SCHOOL' AS entity_type, school_code, district_code, academic_year, school_name AS entity_name,
       final_rating,
       CASE academic_year WHEN 2022 THEN score_2022 WHEN 2023 THEN score_2023 WHEN 2024 THEN score_2024 END
           AS pct_pts_earned
FROM school_rating_cells
JOIN rescale_history_scores USING (row_order)
WHERE school_code IS NOT NULL AND district_code IS NOT NULL
ORDER BY row_order
