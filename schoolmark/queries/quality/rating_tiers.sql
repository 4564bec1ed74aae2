-- Uses: school_rating_cells, district_rating_cells
WITH texts AS (
    SELECT final_rating, count(*) AS cell_count,
           translate(final_rating, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT final_rating FROM school_rating_cells UNION ALL SELECT final_rating FROM district_rating_cells)
    GROUP BY final_rating
),
ranked AS (
    SELECT *, ['Turnaround', 'Priority Improvement', 'Improvement', 'Performance'] AS tiers,
           list_position([contains(folded, lower(tier)) FOR tier IN tiers], true) AS place,
           contains(folded, 'insufficient') AS insufficient
    FROM texts
)
SELECT final_rating, cell_count,
       coalesce(tiers[place], if(insufficient, 'Insufficient Data', 'Other')) AS tier_label,
       coalesce(tiers[place], 'Other/Insufficient') AS tier_bucket,
       coalesce(place, 0) AS tier_rank,
       coalesce(place, if(insufficient, 0, NULL)) AS tier_rank_nullable
FROM ranked
