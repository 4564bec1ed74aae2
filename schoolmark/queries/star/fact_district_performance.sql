-- Uses: entity_totals
SELECT code AS district_code, 2024 AS academic_year, pct_pts_earned, pct_pts_earned_wtd, pts_earned_wtd,
       pts_eligible_wtd, NULL::VARCHAR AS rating_final, enrollment, pct_frl, pct_minority, pct_el, pct_iep
FROM entity_totals
WHERE is_district AND NOT repaired
