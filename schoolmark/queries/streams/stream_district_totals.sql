-- Uses: entity_totals
SELECT code AS district_code, row_count, pct_pts_earned_wtd, pts_earned_wtd, pts_eligible_wtd
FROM entity_totals
WHERE is_district AND NOT repaired
