-- Each unbroken run of matches in which a player batted for one team.
WITH appearances AS (
    SELECT DISTINCT unnest([d.batter_id, d.non_striker_id]) AS player_id, m.date, m.id, i.team
    FROM deliveries AS d
    JOIN innings AS i ON i.id = d.inning_id
    JOIN match_info AS m ON m.id = i.match_id
    WHERE i.team <> '' AND m.date <> ''
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date, id, team) AS n,
           n - row_number() OVER (PARTITION BY player_id, team ORDER BY date, id) AS island
    FROM appearances WHERE player_id IS NOT NULL
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(n)) AS spell_no, team,
       min(date) AS first_date, max(date) AS last_date, count(*) AS appearances
FROM numbered
GROUP BY player_id, team, island
