-- Every batter's record against every bowler, and against all the others.
WITH pairs AS (
    SELECT a.name AS batter, b.name AS bowler, count(*) AS balls,
           sum(coalesce(runs_batter, 0))::BIGINT AS runs,
           count(*) FILTER (wicket = 1 AND player_out = batter_id) AS outs
    FROM deliveries
    JOIN players AS a ON a.registry = batter_id
    JOIN players AS b ON b.registry = bowler_id
    GROUP BY ALL
)
SELECT *, 100 * runs / balls AS strike_rate,
       100 * (sum(runs) OVER career - runs)
           / nullif(sum(balls) OVER career - balls, 0) AS rate_vs_others
FROM pairs
WINDOW career AS (PARTITION BY batter)
