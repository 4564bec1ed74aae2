-- The TOTAL rows of the totals sheet, with their cells read as numbers, as published and `repaired`.
WITH cells AS (
    SELECT *, unnest([false, true]) AS repaired, [pct_pts_earn, pct_pts_earn_weighted] AS percents
    FROM indicator_totals
    WHERE subindicator = 'TOTAL'
),
texts AS (
    SELECT *, [if(c.kind IN ('int', 'float'), c.text, replace(c.text, '%', '')) FOR c IN percents]
              || [pts_earn_weighted, pts_elig_weighted, k12_enrollment_2024,
                  pct_frl_2024, pct_minority_2024, pct_el_2024, pct_iep_2024] AS texts
    FROM cells
),
parsed AS (
    SELECT *, [
        if(isfinite(x), x, NULL) FOR x IN [
            try_cast(regexp_extract(
                t, '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
            ) AS DOUBLE) FOR t IN texts
        ]
    ] AS numbers
    FROM texts
),
scaled AS (
    SELECT *, [
        CASE WHEN percents[i].kind IN ('int', 'float') OR numbers[i] > 1 THEN numbers[i]
             WHEN repaired AND contains(percents[i].text, '%') THEN numbers[i]
             ELSE numbers[i] * 100 END
        FOR i IN [1, 2]
    ] AS points
    FROM parsed
)
SELECT repaired, row_order, dist_number, sch_number,
       pct_pts_earn.text IS NOT NULL AS has_plain, points[1] AS plain,
       pct_pts_earn_weighted.text IS NOT NULL AS has_weighted, points[2] AS weighted,
       numbers[3] AS earned, numbers[4] AS eligible,
       k12_enrollment_2024 IS NOT NULL AS has_enrollment, numbers[5] AS enrollment,
       pct_frl_2024 IS NOT NULL AS has_frl, numbers[6] AS frl,
       pct_minority_2024 IS NOT NULL AS has_minority, numbers[7] AS minority,
       pct_el_2024 IS NOT NULL AS has_el, numbers[8] AS el,
       pct_iep_2024 IS NOT NULL AS has_iep, numbers[9] AS iep
FROM scaled
