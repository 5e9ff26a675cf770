-- The score of every live innings once all messages have arrived.
WITH holding AS (
    SELECT DISTINCT ON (match_ref, innings_no, "over", ball) *
    FROM ball_feed ORDER BY revision DESC, message_id DESC
)
SELECT match_ref, innings_no, last(team ORDER BY "over", ball) AS team,
       sum(coalesce(holding.runs.total, 0))::BIGINT AS runs,
       count(*) FILTER (len(holding.wickets) > 0) AS wickets,
       count(*) FILTER (coalesce(extras.wides, 0) = 0 AND coalesce(extras.noballs, 0) = 0)
           AS legal_balls,
       count(*) FILTER (revision > 0) AS corrected,
       last(batter ORDER BY "over", ball) AS last_batter,
       last(bowler ORDER BY "over", ball) AS last_bowler
FROM holding
WHERE NOT withdrawn
GROUP BY match_ref, innings_no
