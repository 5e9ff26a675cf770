-- The scoreboard after every ball.
WITH scores AS (
    SELECT id, inning_id,
           (sum(coalesce(runs_total, 0)) OVER so_far)::BIGINT AS score,
           (sum(wicket) OVER so_far)::BIGINT AS wickets_down,
           count(*) FILTER (wides = 0 AND no_balls = 0) OVER so_far AS legal_balls,
           (sum(coalesce(runs_total, 0)) OVER (so_far ROWS 11 PRECEDING))::BIGINT AS recent_runs
    FROM deliveries
    WINDOW so_far AS (PARTITION BY inning_id ORDER BY id)
), chases AS (
    SELECT id AS inning_id, target_runs,
           (6 * floor(target_overs) + round(10 * (target_overs - floor(target_overs))))::BIGINT
               AS allotment
    FROM innings WHERE target_runs > 0 AND target_overs > 0
)
SELECT scores.*,
       CASE WHEN target_runs > 0 THEN greatest(target_runs - score, 0) END AS runs_needed,
       CASE WHEN target_runs > 0 THEN greatest(allotment - legal_balls, 0) END AS balls_left,
       6 * runs_needed / nullif(balls_left, 0) AS required_rate
FROM scores LEFT JOIN chases USING (inning_id)
