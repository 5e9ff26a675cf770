-- Each stored row that fails a check.
SELECT 'ball_parent' AS check_name, id AS row_id FROM deliveries AS d
WHERE NOT EXISTS (SELECT 1 FROM innings AS i WHERE i.id = d.inning_id AND i.match_id = d.match_id)
UNION
SELECT 'unknown_player', id
FROM (SELECT id, unnest([batter_id, bowler_id, non_striker_id]) AS who FROM deliveries)
WHERE NOT EXISTS (SELECT 1 FROM players WHERE registry = who)
UNION
SELECT 'runs_mismatch', id FROM deliveries
WHERE runs_total IS NULL OR runs_batter IS NULL OR runs_total <> runs_batter + runs_extra
UNION
SELECT 'wicket_without_player', id FROM deliveries WHERE wicket = 1 AND player_out IS NULL
UNION
SELECT 'innings_parent', id FROM innings WHERE match_id NOT IN (SELECT id FROM match_info)
UNION
SELECT 'innings_without_balls', id FROM innings WHERE id NOT IN (SELECT inning_id FROM deliveries)
UNION
SELECT 'match_without_innings', id FROM match_info WHERE id NOT IN (SELECT match_id FROM innings)
UNION
SELECT 'winner_never_batted', id FROM match_info AS m
WHERE winner <> '' AND NOT EXISTS (SELECT 1 FROM innings WHERE match_id = m.id AND team = m.winner)
