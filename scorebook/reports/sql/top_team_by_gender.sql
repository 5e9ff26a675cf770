-- The team with the highest win percentage for each gender in season 2019.
WITH season AS (
    SELECT * FROM match_info WHERE season = '2019'
), played AS (
    SELECT m.gender, i.team, count(DISTINCT m.id) AS played
    FROM innings AS i JOIN season AS m ON m.id = i.match_id
    GROUP BY ALL
)
SELECT p.gender, p.team, floor(count(*) * 10000 / p.played + 0.5) / 100 AS max_win_percentage
FROM played AS p JOIN season AS m ON m.gender = p.gender AND m.winner = p.team
GROUP BY p.gender, p.team, p.played
QUALIFY row_number() OVER (PARTITION BY p.gender ORDER BY max_win_percentage DESC, p.team) = 1
ORDER BY p.gender
