-- Uses: entity_totals
SELECT code AS school_code, pct_pts_earned, pct_pts_earned_wtd, pts_earned_wtd, pts_eligible_wtd
FROM entity_totals
WHERE NOT is_district AND NOT repaired
