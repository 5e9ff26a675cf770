-- The league table of every event, season and gender.
WITH opening AS (
    SELECT * FROM innings QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY id) <= 2
), scored AS (
    SELECT i.id, i.match_id, i.team, sum(coalesce(d.runs_total, 0)) AS runs,
           count(*) FILTER (d.wides = 0 AND d.no_balls = 0) AS legal
    FROM opening AS i LEFT JOIN deliveries AS d ON d.inning_id = i.id
    WHERE i.team <> ''
    GROUP BY ALL
), standings AS (
    SELECT m.event_name, coalesce(m.season, '') AS season, coalesce(m.gender, '') AS gender, a.team,
           count(*) AS played,
           count(*) FILTER (m.winner = a.team) AS won,
           count(*) FILTER (coalesce(m.winner, '') = '') AS undecided,
           2 * won + undecided AS points,
           6 * (sum(a.runs) * sum(b.legal) - sum(b.runs) * sum(a.legal))
               / nullif(sum(a.legal) * sum(b.legal), 0) AS net_run_rate
    FROM match_info AS m
    JOIN scored AS a ON a.match_id = m.id
    JOIN scored AS b ON b.match_id = m.id AND b.team <> a.team
    WHERE m.event_name <> ''
    GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER (
    PARTITION BY event_name, season, gender ORDER BY points DESC, net_run_rate DESC NULLS LAST, team
)::INT AS place
FROM standings
