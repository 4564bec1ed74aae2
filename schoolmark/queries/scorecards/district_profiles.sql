-- Each named district's rating and demographic percents, with its composite as published and `repaired`.
-- Uses: entity_totals, dim_district
SELECT repaired, district_code, district_name,
       (SELECT arg_min(y2024_final_rating, row_order) FROM district_ratings_wide WHERE district_number = code)
           AS district_rating,
       pct_pts_earned_wtd AS composite_score, enrollment,
       round((COLUMNS('^pct_(?:frl|minority|el|iep)$') * 100)::DECIMAL(38, 9), 1)::DOUBLE AS '\0'
FROM entity_totals
JOIN dim_district ON district_code = code
WHERE is_district
