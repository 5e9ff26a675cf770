-- Each team's run rate by phase of a 20-over innings, per season.
WITH balls AS (
    SELECT coalesce(m.gender, '') AS gender, i.team, m.season, d."over" AS o,
           6 * coalesce(d.runs_total, 0) AS r, CASE WHEN d.wides = 0 AND d.no_balls = 0 THEN 1 END AS l
    FROM deliveries AS d
    JOIN innings AS i ON i.id = d.inning_id
    JOIN match_info AS m ON m.id = i.match_id
    WHERE m.overs = 20 AND d."over" >= 0 AND d."over" < 20 AND i.team <> '' AND m.season <> ''
), rates AS (
    SELECT gender, team, season,
           sum(r) FILTER (o < 6) / sum(l) FILTER (o < 6) AS opening_rate,
           sum(r) FILTER (o >= 6 AND o < 16) / sum(l) FILTER (o >= 6 AND o < 16) AS middle_rate,
           sum(r) FILTER (o >= 16) / sum(l) FILTER (o >= 16) AS closing_rate,
           sum(r) / sum(l) AS overall_rate
    FROM balls
    GROUP BY gender, team, season
)
SELECT *, lag(overall_rate) OVER (PARTITION BY gender, team ORDER BY season) AS previous_rate
FROM rates
