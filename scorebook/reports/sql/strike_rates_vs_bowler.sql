-- Every batter's record against T Quorvane.
SELECT batter.name,
       count(*) AS deliveries,
       sum(coalesce(d.runs_batter, 0))::BIGINT AS total_runs,
       total_runs / count(*) * 100 AS strike_rate
FROM deliveries AS d
JOIN players AS bowler ON bowler.registry = d.bowler_id
JOIN players AS batter ON batter.registry = d.batter_id
WHERE bowler.name = 'T Quorvane'
GROUP BY batter.name
