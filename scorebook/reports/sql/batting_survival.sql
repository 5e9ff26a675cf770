-- The Kaplan-Meier chance of getting past each score, per format and gender.
WITH at_crease AS (
    SELECT inning_id, match_id, batter_id AS player_id, runs_batter AS runs, false AS was_out
    FROM deliveries
    UNION ALL
    SELECT inning_id, match_id, non_striker_id, 0, false FROM deliveries
    UNION ALL
    SELECT inning_id, match_id, player_out, 0, true FROM deliveries
    WHERE wicket = 1 AND wicket_kind IS DISTINCT FROM 'retired hurt'
), knocks AS (
    SELECT coalesce(match_type, '') AS match_type, coalesce(gender, '') AS gender,
           sum(coalesce(runs, 0))::BIGINT AS score, bool_or(was_out) AS was_out
    FROM at_crease JOIN match_info AS m ON m.id = match_id
    WHERE player_id IS NOT NULL
    GROUP BY 1, 2, inning_id, match_id, player_id
), endings AS (
    SELECT *, count(*) OVER (PARTITION BY match_type, gender ORDER BY score DESC) AS at_risk
    FROM knocks
), steps AS (
    SELECT match_type, gender, score, at_risk, count(*) FILTER (was_out) AS dismissed
    FROM endings GROUP BY ALL
)
SELECT *, product(1 - dismissed / at_risk) OVER (PARTITION BY match_type, gender ORDER BY score)
          AS survival
FROM steps
