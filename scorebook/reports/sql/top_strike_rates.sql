-- The ten highest strike rates of season 2019/20.
SELECT name AS player_name, 100 * sum(runs_batter) / count(*) AS strike_rate
FROM deliveries JOIN players ON registry = batter_id
WHERE inning_id IN (
    SELECT id FROM innings WHERE match_id IN (SELECT id FROM match_info WHERE season = '2019/20')
)
GROUP BY name
ORDER BY strike_rate DESC NULLS LAST, player_name
LIMIT 10
