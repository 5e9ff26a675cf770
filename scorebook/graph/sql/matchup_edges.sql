-- The balls that each batter faced from each bowler.
SELECT batter_id AS src, bowler_id AS dst, count(*) AS weight
FROM deliveries
WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL
GROUP BY ALL
