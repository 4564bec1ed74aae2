-- Uses: anomaly_points
WITH changes AS (
    SELECT yoy_pct_change AS change, if(min(change) OVER () = max(change) OVER (), 0.5, 0) AS margin,
           min(change) OVER () - margin AS low, max(change) OVER () + margin AS high
    FROM anomaly_points
),
counts AS (
    SELECT least(floor(round(40 * (change - low) / (high - low), 9)) + 1, 40) AS bin_number, count(*) AS n
    FROM changes
    GROUP BY bin_number
),
bins AS (SELECT unnest(range(1, 41))::INTEGER AS bin_number, * FROM (SELECT DISTINCT low, high FROM changes))
SELECT bins.bin_number,
       round(low + (high - low) * (bins.bin_number - 1) / 40, 9) AS bin_low,
       round(low + (high - low) * bins.bin_number / 40, 9) AS bin_high,
       coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (bin_number)
