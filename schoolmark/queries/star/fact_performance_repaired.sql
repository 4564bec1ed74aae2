-- Uses: school_facts
SELECT * EXCLUDE (reissued, repaired) REPLACE ((
    SELECT arg_min(y2024_final_rating, row_order)
    FROM school_ratings_wide
    WHERE school_number = school_code AND district_number = district_code
) AS rating_final)
FROM school_facts
WHERE NOT reissued AND repaired
