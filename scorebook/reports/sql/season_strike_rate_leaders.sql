-- The ten best strike rates of every season and gender, among batters with at least 30 balls.
WITH totals AS (
    SELECT coalesce(m.season, '') AS season, coalesce(m.gender, '') AS gender, p.name AS player_name,
           count(*) AS balls, sum(coalesce(d.runs_batter, 0))::BIGINT AS runs
    FROM deliveries AS d
    JOIN match_info AS m ON m.id = d.match_id
    JOIN players AS p ON p.registry = d.batter_id
    GROUP BY ALL
)
SELECT season, gender,
       row_number() OVER (
           PARTITION BY season, gender ORDER BY runs / balls DESC, player_name
       )::INT AS place,
       player_name, balls, runs, 100 * runs / balls AS strike_rate
FROM totals
WHERE balls >= 30
QUALIFY place <= 10
