-- The batting card of every innings.
WITH at_crease AS (
    SELECT inning_id, batter_id AS player_id, id * 2 AS moment, coalesce(runs_batter, 0) AS scored
    FROM deliveries
    UNION ALL
    SELECT inning_id, non_striker_id, id * 2 + 1, NULL FROM deliveries
), cards AS (
    SELECT inning_id, player_id,
           row_number() OVER (PARTITION BY inning_id ORDER BY min(moment))::INT AS batting_order,
           count(scored) AS balls, coalesce(sum(scored), 0)::BIGINT AS runs,
           count(*) FILTER (scored = 4) AS fours, count(*) FILTER (scored = 6) AS sixes
    FROM at_crease WHERE player_id IS NOT NULL
    GROUP BY inning_id, player_id
), outs AS (
    SELECT inning_id, player_out AS player_id, last(coalesce(wicket_kind, '') ORDER BY id) AS kind
    FROM deliveries WHERE wicket = 1
    GROUP BY ALL
)
SELECT inning_id, player_id, name, batting_order, balls, runs, fours, sixes,
       100 * runs / nullif(balls, 0) AS strike_rate, coalesce(kind, 'not out') AS how_out
FROM cards
LEFT JOIN outs USING (inning_id, player_id)
LEFT JOIN players ON registry = player_id
