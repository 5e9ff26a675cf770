-- The periods of continuous play once all messages have arrived.
WITH reports AS (
    SELECT DISTINCT message_id, match_ref, make_timestamp(epoch_us(bowled_at)) AS bowled,
           coalesce(runs.total, 0) AS total
    FROM ball_feed WHERE revision = 0 AND NOT withdrawn AND bowled_at IS NOT NULL
), gaps AS (
    SELECT *, bowled - lag(bowled) OVER (PARTITION BY match_ref ORDER BY bowled) AS gap FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
              OVER (PARTITION BY match_ref ORDER BY bowled) AS session_no
    FROM gaps
)
SELECT match_ref, min(bowled) AS first_ball_at, max(bowled) AS last_ball_at,
       count(*) AS balls, sum(total)::BIGINT AS runs
FROM numbered
GROUP BY match_ref, session_no
