-- Runs of two or more wickets on a bowler's consecutive balls.
WITH balls AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, bowler_id ORDER BY id) AS n
    FROM deliveries WHERE bowler_id IS NOT NULL
), strikes AS (
    SELECT *, n - row_number() OVER (PARTITION BY match_id, bowler_id ORDER BY id) AS island
    FROM balls
    WHERE wicket = 1
      AND wicket_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
)
SELECT min(id) AS first_ball_id, max(id) AS last_ball_id, match_id, bowler_id,
       count(*)::INT AS wickets, count(*) >= 3 AS hat_trick
FROM strikes
GROUP BY match_id, bowler_id, island
HAVING count(*) >= 2
