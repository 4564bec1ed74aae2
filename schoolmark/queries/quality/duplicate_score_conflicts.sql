-- Uses: detail_values
SELECT sch_number AS school_code, count(*) AS row_count,
       first(pct_pts_earn ORDER BY row_order) AS first_score,
       last(pct_pts_earn ORDER BY row_order) AS last_score
FROM detail_values
WHERE NOT reissued AND NOT repaired AND sch_number <> 'ALL' AND indicator = 'ACH' AND subcategory = 'All Students'
GROUP BY sch_number
HAVING (first_score IS NULL) <> (last_score IS NULL) OR abs(first_score - last_score) > 0.000001
