-- Wins, matches played and win percentage per season, gender and team.
WITH wins AS (
    SELECT season AS year, gender, winner AS team, count(*) AS total_wins
    FROM match_info
    GROUP BY ALL
), played AS (
    SELECT m.season AS year, m.gender, i.team, count(DISTINCT m.id) AS total_matches
    FROM innings AS i JOIN match_info AS m ON m.id = i.match_id
    GROUP BY ALL
)
SELECT year, gender, team, total_wins, total_matches,
       floor(total_wins * 10000 / total_matches + 0.5) / 100 AS win_percentage
FROM wins JOIN played USING (year, gender, team)
ORDER BY year DESC, gender, win_percentage DESC, team
