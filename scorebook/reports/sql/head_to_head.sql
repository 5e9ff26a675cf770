-- The record between every two teams that have met.
WITH sides AS (
    SELECT match_id AS id, min(team) AS team_a, max(team) AS team_b
    FROM innings WHERE team <> ''
    GROUP BY match_id HAVING count(DISTINCT team) = 2
)
SELECT coalesce(gender, '') AS gender, team_a, team_b,
       count(*) AS meetings,
       count(*) FILTER (winner = team_a) AS wins_a,
       count(*) FILTER (winner = team_b) AS wins_b,
       meetings - wins_a - wins_b AS undecided,
       max(coalesce(date, '')) AS last_date,
       last(coalesce(winner, '') ORDER BY coalesce(date, ''), id) AS last_winner
FROM match_info JOIN sides USING (id)
GROUP BY 1, 2, 3
