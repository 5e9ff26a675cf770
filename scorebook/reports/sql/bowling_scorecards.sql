-- The bowling card of every innings.
WITH overs AS (
    SELECT inning_id, bowler_id, "over",
           count(*) FILTER (wides = 0 AND no_balls = 0) AS legal,
           sum(coalesce(runs_batter, 0) + wides + no_balls) AS charged,
           count(*) FILTER (wicket = 1 AND wicket_kind IN (
               'bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'
           )) AS taken
    FROM deliveries WHERE bowler_id IS NOT NULL
    GROUP BY ALL
)
SELECT inning_id, bowler_id,
       sum(legal)::BIGINT AS legal_balls, sum(charged)::BIGINT AS conceded,
       sum(taken)::BIGINT AS wickets,
       count("over") FILTER (legal >= 6 AND charged = 0) AS maidens,
       6 * conceded / nullif(legal_balls, 0) AS economy
FROM overs
GROUP BY inning_id, bowler_id
