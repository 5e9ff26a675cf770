-- The innings that the standing balls of the feed add to the stored tables.
WITH holding AS (
    SELECT DISTINCT ON (match_ref, innings_no, "over", ball) *
    FROM ball_feed ORDER BY revision DESC, message_id DESC
), standing AS (
    SELECT *,
           dense_rank() OVER (ORDER BY match_ref)
               + (SELECT coalesce(max(id), 0) FROM match_info) AS match_id,
           dense_rank() OVER (ORDER BY match_ref, innings_no)
               + (SELECT coalesce(max(id), 0) FROM innings) AS inning_id,
           row_number() OVER (ORDER BY match_ref, innings_no, "over", ball)
               + (SELECT coalesce(max(id), 0) FROM deliveries) AS id,
           min(epoch_us(bowled_at)) OVER (PARTITION BY match_ref) AS started,
           count(team) OVER (PARTITION BY match_ref, innings_no, team) AS mentions
    FROM holding WHERE NOT withdrawn
)
SELECT inning_id, match_id, match_ref,
       coalesce(strftime(make_timestamp(started), '%Y-%m-%d'), '') AS date,
       coalesce(first(team ORDER BY mentions DESC, team), '') AS team,
       count(*) AS balls,
       min(id) AS first_ball_id,
       sum(coalesce(runs.total, 0))::BIGINT AS runs,
       count(*) FILTER (len(wickets) > 0) AS wickets,
       count(*) FILTER (registry IS NULL) AS unresolved_batters
FROM standing LEFT JOIN players ON name = batter
GROUP BY inning_id, match_id, match_ref, started
