-- Everyone who faced or bowled a ball, with their role.
WITH bowlers AS (SELECT DISTINCT bowler_id AS id FROM deliveries WHERE bowler_id IS NOT NULL)
SELECT id, 'bowler' AS node_type FROM bowlers
UNION
SELECT batter_id, 'batsman' FROM deliveries
WHERE batter_id IS NOT NULL AND batter_id NOT IN (SELECT id FROM bowlers)
