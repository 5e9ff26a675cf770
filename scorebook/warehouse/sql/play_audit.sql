-- Each stored ball that the laws of the game do not allow.
WITH balls AS (
    SELECT *, wides = 0 AND no_balls = 0 AS legal,
           sum(coalesce(runs_total, 0)) OVER earlier AS score,
           count(*) FILTER (wicket = 1 AND wicket_kind IS DISTINCT FROM 'retired hurt') OVER earlier
               AS outs,
           row_number() OVER (PARTITION BY inning_id ORDER BY id)
               - row_number() OVER (PARTITION BY inning_id, "over" ORDER BY id) AS stretch
    FROM deliveries
    WINDOW earlier AS (
        PARTITION BY inning_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT 'over_too_long' AS check_name, id AS row_id FROM balls
WHERE legal AND "over" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inning_id, "over", stretch ORDER BY id) > 6
UNION ALL
SELECT 'ball_after_all_out', id FROM balls WHERE outs >= 10
UNION ALL
SELECT 'ball_after_target', b.id FROM balls AS b JOIN innings AS i ON i.id = b.inning_id
WHERE i.target_runs > 0 AND b.score >= i.target_runs
UNION ALL
SELECT 'player_in_two_places', id FROM deliveries
WHERE batter_id = bowler_id OR batter_id = non_striker_id OR bowler_id = non_striker_id
