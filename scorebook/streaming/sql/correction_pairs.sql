-- Every correction with the first reports sent within an hour of it.
WITH messages AS (
    SELECT DISTINCT message_id, match_ref, innings_no, "over", ball, revision, withdrawn,
           epoch_us(sent_at) AS sent,
           CASE WHEN withdrawn THEN 0 ELSE coalesce(runs.total, 0) END AS total
    FROM ball_feed
)
SELECT c.message_id AS correction_id, c.match_ref, c.withdrawn,
       count(r.message_id) AS reports, max(r.message_id) AS report_id,
       arg_max((c.sent - r.sent) / 1000000, r.message_id) AS delay_seconds,
       arg_max(c.total - r.total, r.message_id) AS runs_change
FROM messages AS c
LEFT JOIN messages AS r
    ON r.revision = 0 AND abs(c.sent - r.sent) <= 3600000000
    AND r.match_ref = c.match_ref AND r.innings_no = c.innings_no
    AND r."over" = c."over" AND r.ball = c.ball
WHERE c.revision > 0
GROUP BY 1, 2, 3
