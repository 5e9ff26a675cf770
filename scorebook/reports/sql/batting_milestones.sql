-- Every fifty and hundred, ranked by the balls it took.
WITH progress AS (
    SELECT inning_id, batter_id, id, match_id,
           sum(coalesce(runs_batter, 0)) OVER knock AS total, count(*) OVER knock AS balls_taken
    FROM deliveries WHERE batter_id IS NOT NULL
    WINDOW knock AS (PARTITION BY inning_id, batter_id ORDER BY id)
), reached AS (
    SELECT p.inning_id, p.batter_id, milestone, p.id AS ball_id, p.balls_taken,
           coalesce(m.match_type, '') AS match_type
    FROM progress AS p
    JOIN (VALUES (50), (100)) AS marks (milestone) ON p.total >= milestone
    LEFT JOIN match_info AS m ON m.id = p.match_id
    QUALIFY row_number() OVER (PARTITION BY p.inning_id, p.batter_id, milestone ORDER BY p.id) = 1
)
SELECT *, rank() OVER (PARTITION BY match_type, milestone ORDER BY balls_taken) AS speed_rank
FROM reached
