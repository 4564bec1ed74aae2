-- Uses: school_trend
WITH scores AS (
    SELECT academic_year, upper_rank, round(pct_pts_earned, 6) AS score,
           count(*) FILTER (tier_numeric >= upper_rank) AS above,
           count(*) FILTER (tier_numeric < upper_rank) AS below
    FROM (SELECT *, unnest([2, 3, 4]) AS upper_rank FROM school_trend)
    WHERE pct_pts_earned IS NOT NULL AND tier_numeric > 0
    GROUP BY ALL
),
cuts AS (
    SELECT academic_year, upper_rank, score AS cut_score,
           sum(above + below) OVER (PARTITION BY academic_year, upper_rank)::BIGINT AS n,
           (sum(above) OVER rising - above + sum(below) OVER falling)::BIGINT AS n_wrong
    FROM scores
    WINDOW rising AS (PARTITION BY academic_year, upper_rank ORDER BY score),
           falling AS (PARTITION BY academic_year, upper_rank ORDER BY score DESC)
)
SELECT DISTINCT ON (academic_year, upper_rank) * FROM cuts ORDER BY n_wrong, cut_score
