-- Each player's degree, triangles and clustering coefficient.
WITH arcs AS (
    SELECT batter_id AS a, bowler_id AS b FROM deliveries WHERE batter_id <> bowler_id
    UNION SELECT bowler_id, batter_id FROM deliveries WHERE batter_id <> bowler_id
), degrees AS (
    SELECT id, count(b) AS degree
    FROM (SELECT batter_id AS id FROM deliveries UNION SELECT bowler_id FROM deliveries)
    LEFT JOIN arcs ON a = id
    WHERE id IS NOT NULL
    GROUP BY id
), closed AS (
    SELECT x.a AS id, count(*) AS found
    FROM arcs AS x
    JOIN arcs AS y ON y.a = x.a AND x.b < y.b
    JOIN arcs AS z ON z.a = x.b AND z.b = y.b
    GROUP BY ALL
)
SELECT id, degree, coalesce(found, 0) AS triangles,
       CASE WHEN degree < 2 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END AS clustering
FROM degrees LEFT JOIN closed USING (id)
