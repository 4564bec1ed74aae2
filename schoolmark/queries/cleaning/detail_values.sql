-- Both issues of the detail sheet, with their cells read as numbers. Each row occurs twice: once as
-- published, and once `repaired`, where text with a percent sign is never taken for a fraction.
WITH sheets AS (
    SELECT false AS reissued, * FROM indicator_detail
    UNION ALL BY NAME
    SELECT true AS reissued, * FROM detail_reissue
),
cells AS (
    SELECT *, unnest([false, true]) AS repaired,
           [pct_pts_earn, ach_percentile, pwr_grad_rate_4yr, pwr_grad_rate_5yr, pwr_rate] AS percents
    FROM sheets
),
texts AS (
    SELECT *, [if(c.kind IN ('int', 'float'), c.text, replace(c.text, '%', '')) FOR c IN percents]
              || [ach_n_valid, ach_mean_ss, gro_n_valid, gro_median_sgp, k12_enrollment_2024] AS texts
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
        FOR i IN [1, 2, 3, 4, 5]
    ] AS points
    FROM parsed
)
SELECT reissued, repaired, row_order, dist_number, sch_number, indicator, subcategory, rating_final,
       points[1] AS pct_pts_earn, points[2] AS ach_percentile, points[3] AS pwr_grad_rate_4yr,
       points[4] AS pwr_grad_rate_5yr, points[5] AS pwr_rate,
       numbers[6] AS ach_n_valid, numbers[7] AS ach_mean_ss, numbers[8] AS gro_n_valid,
       numbers[9] AS gro_median_sgp, numbers[10] AS k12_enrollment_2024
FROM scaled
