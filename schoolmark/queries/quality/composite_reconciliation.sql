-- Uses: school_totals, school_history
WITH rated AS (
    SELECT school_code, first(pct_pts_earned ORDER BY district_code) AS history_score
    FROM school_history
    WHERE academic_year = 2024
    GROUP BY school_code
)
SELECT school_code, pct_pts_earned_wtd AS published_score,
       if(pts_eligible_wtd > 0, 100 * pts_earned_wtd / pts_eligible_wtd, NULL) AS points_score, history_score,
       round((published_score - points_score)::DECIMAL(38, 9), 1)::DOUBLE AS points_diff,
       round((published_score - history_score)::DECIMAL(38, 9), 1)::DOUBLE AS history_diff
FROM school_totals LEFT JOIN rated USING (school_code)
