-- Uses: rating_tiers
WITH cells AS (
    SELECT 'indicator_detail' AS table_name, column_name, 'number' AS rule, cell AS text, NULL AS kind
    FROM indicator_detail UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_valid$|_ss$|_sgp$|^k12')))
    UNION ALL
    SELECT 'indicator_detail', column_name, 'percent', cell.text, cell.kind
    FROM indicator_detail UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^pct_|^pwr_|percentile')))
    UNION ALL
    SELECT 'indicator_totals', column_name, 'number', cell, NULL
    FROM indicator_totals UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^pts_|_2024$')))
    UNION ALL
    SELECT 'indicator_totals', column_name, 'percent', cell.text, cell.kind
    FROM indicator_totals UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^pct_pts')))
    UNION ALL
    SELECT 'school_ratings_wide', column_name, 'score', cell.text, cell.kind
    FROM school_ratings_wide UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_points_earned$')))
),
ratings AS (
    SELECT 'school_ratings_wide' AS table_name, column_name, final_rating
    FROM school_ratings_wide UNPIVOT INCLUDE NULLS (final_rating FOR column_name IN (COLUMNS('_final_rating')))
    UNION ALL
    SELECT 'district_ratings_wide', column_name, final_rating
    FROM district_ratings_wide UNPIVOT INCLUDE NULLS (final_rating FOR column_name IN (COLUMNS('_final_rating')))
),
readings AS (
    SELECT *, rule = 'percent' AND (kind IN ('int', 'float')) IS NOT TRUE AS is_percent_text,
           try_cast(regexp_extract(
               if(is_percent_text, replace(text, '%', ''), text),
               '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
           ) AS DOUBLE) AS number,
           CASE WHEN NOT isfinite(number) THEN NULL
                WHEN number <= 1 AND (is_percent_text OR rule = 'score' AND kind = 'float') THEN number * 100
                ELSE number END AS value
    FROM cells
),
outcomes AS (
    SELECT table_name, column_name, value,
           CASE WHEN text IS NULL THEN 'blank' WHEN text = '-' THEN 'withheld' WHEN value = number THEN 'read'
                WHEN value IS NULL THEN 'unreadable' ELSE 'rescaled' END AS outcome
    FROM readings
    UNION ALL
    SELECT table_name, column_name, tier_rank_nullable, coalesce(tier_label, 'blank')
    FROM ratings LEFT JOIN rating_tiers USING (final_rating)
)
SELECT table_name, column_name, outcome, count(*) AS n_cells, min(value) AS min_value, max(value) AS max_value
FROM outcomes
GROUP BY ALL
