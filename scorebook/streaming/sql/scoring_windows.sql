-- Scoring in half-hour windows that start every ten minutes, once all messages have arrived.
WITH reports AS (
    SELECT DISTINCT message_id, match_ref, bowled_at, sent_at > bowled_at + INTERVAL 10 MINUTE AS late,
           runs.total AS total, len(wickets) > 0 AS took_wicket
    FROM ball_feed WHERE revision = 0 AND NOT withdrawn AND bowled_at IS NOT NULL
)
SELECT match_ref,
       make_timestamp((epoch_us(bowled_at) // 600000000 - back) * 600000000) AS window_start,
       count(*) FILTER (NOT late) AS balls,
       coalesce(sum(total) FILTER (NOT late), 0)::BIGINT AS runs,
       count(*) FILTER (took_wicket AND NOT late) AS wickets,
       count(*) FILTER (late) AS late_reports
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM reports)
GROUP BY 1, 2
