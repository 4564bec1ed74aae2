-- Uses: school_performance_stored_rating, school_history
SELECT scorecard.* EXCLUDE (rating_final, performance_tier, tier_rank, n_size_flag),
       final_rating, school_history.pct_pts_earned AS rot_pct_pts_earned, performance_tier, tier_rank, n_size_flag
FROM school_performance_stored_rating AS scorecard
LEFT JOIN school_history USING (school_code, district_code, academic_year)
