-- The partnerships of every innings.
WITH balls AS (
    SELECT *, list_sort([batter_id, non_striker_id], 'ASC', 'NULLS LAST') AS pair,
           1 + count(*) FILTER (wicket = 1) OVER (
               PARTITION BY inning_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS stand
    FROM deliveries
), stands AS (
    SELECT inning_id, stand::INT AS stand_no, first(pair ORDER BY id) AS pair, count(*) AS balls,
           sum(coalesce(runs_total, 0))::BIGINT AS runs, last(wicket ORDER BY id) <> 1 AS unbroken
    FROM balls
    GROUP BY inning_id, stand
)
SELECT inning_id, stand_no, pair[1] AS player_a, pair[2] AS player_b, balls, runs,
       (sum(runs) OVER (PARTITION BY inning_id ORDER BY stand_no))::BIGINT AS score_at_end, unbroken
FROM stands
