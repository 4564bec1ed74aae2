-- One row per final rating in the district sheet.
SELECT row_order, district_number AS district_code, district_name, source_column,
       source_column[2:5]::INTEGER AS academic_year, final_rating
FROM (UNPIVOT district_ratings_wide ON COLUMNS('^y20\d\d_final_rating') INTO NAME source_column VALUE final_rating)
