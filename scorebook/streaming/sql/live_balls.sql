-- The balls that stand once all messages have arrived.
WITH holding AS (
    SELECT DISTINCT ON (match_ref, innings_no, "over", ball) *
    FROM ball_feed ORDER BY revision DESC, message_id DESC
)
SELECT match_ref, innings_no, "over", ball, message_id, revision,
       a.registry AS batter_id, b.registry AS bowler_id,
       coalesce(runs.batter, 0) AS runs_batter,
       coalesce(extras.wides, 0) + coalesce(extras.noballs, 0)
           + coalesce(extras.byes, 0) + coalesce(extras.legbyes, 0) AS runs_extra,
       coalesce(runs.total, 0) AS runs_total,
       (coalesce(len(wickets), 0) > 0)::INT AS wicket
FROM holding
LEFT JOIN players AS a ON a.name = holding.batter
LEFT JOIN players AS b ON b.name = holding.bowler
WHERE NOT withdrawn
