-- One career line per player.
WITH knocks AS (
    SELECT batter_id, count(*) AS faced, sum(coalesce(runs_batter, 0)) AS scored
    FROM deliveries GROUP BY batter_id, inning_id
), on_field AS (
    SELECT DISTINCT match_id, unnest([batter_id, non_striker_id, bowler_id, fielder]) AS who
    FROM deliveries
), falls AS (
    SELECT *, CASE wicket_kind WHEN 'caught' THEN fielder WHEN 'caught and bowled' THEN bowler_id END
              AS catcher
    FROM deliveries WHERE wicket = 1
), careers AS (
    SELECT registry, name,
           (SELECT count(*) FROM on_field WHERE who = registry) AS match_count,
           (SELECT coalesce(sum(faced), 0)::BIGINT FROM knocks WHERE batter_id = registry) AS balls,
           (SELECT coalesce(sum(scored), 0)::BIGINT FROM knocks WHERE batter_id = registry) AS runs,
           (SELECT max(scored)::BIGINT FROM knocks WHERE batter_id = registry) AS best_score,
           (SELECT count(*) FROM falls
            WHERE player_out = registry AND wicket_kind IS DISTINCT FROM 'retired hurt') AS outs,
           (SELECT count(*) FROM falls WHERE bowler_id = registry AND wicket_kind IN (
               'bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'
           )) AS wickets,
           (SELECT count(*) FROM falls WHERE catcher = registry) AS catches,
           (SELECT count(*) FROM match_info WHERE player_of_match = name) AS awards
    FROM players
)
SELECT registry, name, match_count, balls, runs, best_score, outs,
       runs / nullif(outs, 0) AS batting_average, wickets, catches, awards
FROM careers
