-- One row per final rating in the school sheet.
SELECT row_order, school_number AS school_code, district_number AS district_code, school_name,
       source_column[2:5]::INTEGER AS academic_year, final_rating
FROM (UNPIVOT school_ratings_wide ON COLUMNS('^y20\d\d_final_rating$') INTO NAME source_column VALUE final_rating)
