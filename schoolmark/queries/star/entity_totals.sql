-- The totals of every school and district, as published and `repaired`.
-- Uses: totals_values
SELECT repaired, sch_number = 'ALL' AS is_district, if(sch_number = 'ALL', dist_number, sch_number) AS code,
       count(*) AS row_count,
       first(plain ORDER BY row_order) FILTER (has_plain) AS pct_pts_earned,
       first(weighted ORDER BY row_order) FILTER (has_weighted) AS pct_pts_earned_wtd,
       coalesce(sum(earned), 0) AS pts_earned_wtd,
       coalesce(sum(eligible), 0) AS pts_eligible_wtd,
       try_cast(trunc(first(enrollment ORDER BY row_order) FILTER (has_enrollment)) AS INTEGER) AS enrollment,
       first(frl ORDER BY row_order) FILTER (has_frl) AS pct_frl,
       first(minority ORDER BY row_order) FILTER (has_minority) AS pct_minority,
       first(el ORDER BY row_order) FILTER (has_el) AS pct_el,
       first(iep ORDER BY row_order) FILTER (has_iep) AS pct_iep
FROM totals_values
WHERE code IS NOT NULL
GROUP BY repaired, is_district, code
