-- What the wide ball table holds for each season.
SELECT coalesce(m.season, '') AS season, count(*) AS balls, count(DISTINCT d.match_id) AS match_count,
       sum(coalesce(d.runs_total, 0))::BIGINT AS runs,
       count(DISTINCT i.team) AS teams, count(DISTINCT p.name) AS batters
FROM deliveries AS d
LEFT JOIN match_info AS m ON m.id = d.match_id
LEFT JOIN innings AS i ON i.id = d.inning_id
LEFT JOIN players AS p ON p.registry = d.batter_id
GROUP BY ALL
