-- Each team's longest and current run of wins.
WITH results AS (
    SELECT DISTINCT coalesce(m.gender, '') AS gender, i.team, m.date, m.id,
           coalesce(m.winner = i.team, false) AS won
    FROM innings AS i JOIN match_info AS m ON m.id = i.match_id
    WHERE i.team <> '' AND m.date <> ''
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gender, team ORDER BY date, id) AS n,
           n - row_number() OVER (PARTITION BY gender, team, won ORDER BY date, id) AS island
    FROM results
), streaks AS (
    SELECT gender, team, count(*) AS wins, min(date) AS began, max(date) AS ended, max(n) AS last_n
    FROM numbered WHERE won
    GROUP BY gender, team, island
), teams AS (
    SELECT gender, team, count(*) AS played FROM results GROUP BY ALL
)
SELECT gender, team, played,
       coalesce(max(wins), 0) AS longest_streak,
       first(began ORDER BY wins DESC, last_n) AS streak_from,
       first(ended ORDER BY wins DESC, last_n) AS streak_to,
       coalesce(max(wins) FILTER (last_n = played), 0) AS current_streak
FROM teams LEFT JOIN streaks USING (gender, team)
GROUP BY gender, team, played
