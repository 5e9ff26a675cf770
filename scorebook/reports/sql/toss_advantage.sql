-- How often the toss winner won, by every combination of season, gender and toss decision.
WITH tosses AS (
    SELECT coalesce(season, '') AS s, coalesce(gender, '') AS g, coalesce(toss_decision, '') AS t,
           winner = toss_winner AS won
    FROM match_info WHERE winner <> '' AND toss_winner <> ''
)
SELECT grouping(s, g, t)::INT AS grain,
       coalesce(s, 'all') AS season, coalesce(g, 'all') AS gender, coalesce(t, 'all') AS toss_decision,
       count(*) AS decided, count(*) FILTER (won) AS toss_winner_won,
       floor(toss_winner_won * 10000 / decided + 0.5) / 100 AS win_percentage
FROM tosses
GROUP BY CUBE (s, g, t)
HAVING count(*) > 0
