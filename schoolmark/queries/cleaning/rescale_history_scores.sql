WITH parsed AS (
    SELECT row_order,
           [y2022_percent_points_earned, y2023_percent_points_earned, y2024_percent_points_earned] AS cells,
           [
               try_cast(regexp_extract(
                   c.text, '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
               ) AS DOUBLE) FOR c IN cells
           ] AS numbers
    FROM school_ratings_wide
),
scaled AS (
    SELECT row_order, [
        CASE WHEN NOT isfinite(numbers[i]) THEN NULL
             WHEN cells[i].kind = 'float' AND numbers[i] <= 1 THEN numbers[i] * 100
             ELSE numbers[i] END
        FOR i IN [1, 2, 3]
    ] AS scores
    FROM parsed
)
SELECT row_order, scores[1] AS score_2022, scores[2] AS score_2023, scores[3] AS score_2024
FROM scaled
