-- What T Quorvane did in each match with a ball that names them in any role.
SELECT match_id,
       count(*) FILTER (batter_id = registry) AS balls_faced,
       coalesce(sum(runs_batter) FILTER (batter_id = registry), 0)::BIGINT AS runs,
       count(*) FILTER (
           wicket = 1 AND player_out = registry AND wicket_kind IS DISTINCT FROM 'retired hurt'
       ) AS outs,
       count(*) FILTER (bowler_id = registry AND wides = 0 AND no_balls = 0) AS balls_bowled,
       count(*) FILTER (wicket = 1 AND bowler_id = registry AND wicket_kind IN (
           'bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'
       )) AS wickets,
       count(*) FILTER (wicket = 1 AND fielder = registry) AS fielded
FROM deliveries
JOIN players ON list_contains([batter_id, bowler_id, non_striker_id, player_out, fielder], registry)
WHERE name = 'T Quorvane'
GROUP BY match_id
