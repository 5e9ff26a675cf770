-- The runs that each batter added and each bowler saved in first innings, beyond expectation.
WITH situations AS (
    SELECT d.id, d.inning_id, d.batter_id, d.bowler_id, coalesce(d.runs_total, 0) AS runs, m.overs,
           count(*) FILTER (d.wides = 0 AND d.no_balls = 0) OVER earlier // 6 AS overs_done,
           coalesce(sum(d.wicket) OVER earlier, 0) AS wickets_down,
           sum(coalesce(d.runs_total, 0)) OVER (PARTITION BY d.inning_id ORDER BY d.id DESC) AS to_come
    FROM (SELECT match_id, min(id) AS id FROM innings GROUP BY match_id) AS i
    JOIN match_info AS m ON m.id = i.match_id
    JOIN deliveries AS d ON d.inning_id = i.id
    WHERE m.overs > 0 AND m.winner <> ''
    WINDOW earlier AS (
        PARTITION BY d.inning_id ORDER BY d.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), valued AS (
    SELECT *, avg(to_come) OVER (PARTITION BY overs, overs_done, wickets_down) AS expected
    FROM situations
), gains AS (
    SELECT *, runs + lead(expected, 1, 0) OVER (PARTITION BY inning_id ORDER BY id) - expected AS gain
    FROM valued
), credits AS (
    SELECT batter_id AS player_id, 'batter' AS role, gain FROM gains
    UNION ALL
    SELECT bowler_id, 'bowler', -gain FROM gains
)
SELECT player_id, name, role, count(*) AS balls, sum(gain) AS runs_added
FROM credits JOIN players ON registry = player_id
GROUP BY ALL
