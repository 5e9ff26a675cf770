-- The totals of every batter and bowler pair once all balls have arrived.
SELECT batter_id, bowler_id, a.name AS batter, b.name AS bowler, count(*) AS balls,
       sum(coalesce(runs_batter, 0))::BIGINT AS runs, 100 * runs / balls AS strike_rate,
       max(id) AS last_ball_id
FROM deliveries
LEFT JOIN players AS a ON a.registry = batter_id
LEFT JOIN players AS b ON b.registry = bowler_id
WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL
GROUP BY 1, 2, 3, 4
