-- Each chase's result and margin as the balls imply it, compared with the recorded winner.
WITH scores AS (
    SELECT i.match_id, coalesce(i.team, '') AS team, i.target_runs,
           row_number() OVER (PARTITION BY i.match_id ORDER BY i.id) AS n,
           coalesce(sum(d.runs_total), 0)::BIGINT AS runs, coalesce(sum(d.wicket), 0)::BIGINT AS lost
    FROM innings AS i LEFT JOIN deliveries AS d ON d.inning_id = i.id
    GROUP BY i.id, i.match_id, i.team, i.target_runs
)
SELECT m.id AS match_id, a.team AS first_team, b.team AS second_team,
       a.runs AS first_runs, b.runs AS second_runs,
       CASE WHEN b.runs >= b.target_runs THEN 'chased'
            WHEN b.runs = b.target_runs - 1 THEN 'tied' ELSE 'defended' END AS verdict,
       CASE verdict WHEN 'chased' THEN 10 - b.lost ELSE b.target_runs - 1 - b.runs END AS margin,
       coalesce(m.winner, '')
           = CASE verdict WHEN 'chased' THEN b.team WHEN 'defended' THEN a.team ELSE '' END AS agrees
FROM match_info AS m
JOIN scores AS a ON a.match_id = m.id AND a.n = 1
JOIN scores AS b ON b.match_id = m.id AND b.n = 2
WHERE b.target_runs > 0
