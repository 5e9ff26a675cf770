-- Every over and the score once it was complete. A ball without a number joins the over begun last.
WITH openings AS (
    SELECT inning_id, "over", min(id) AS id FROM deliveries WHERE "over" IS NOT NULL GROUP BY ALL
), overs AS (
    SELECT d.inning_id, coalesce(d."over", o."over", 0) AS "over",
           count(*) FILTER (wides = 0 AND no_balls = 0) AS legal_balls,
           sum(coalesce(runs_total, 0))::BIGINT AS runs, sum(runs_extra)::BIGINT AS extras,
           sum(wicket)::BIGINT AS wickets
    FROM deliveries AS d ASOF LEFT JOIN openings AS o ON o.inning_id = d.inning_id AND d.id >= o.id
    GROUP BY 1, 2
)
SELECT *, (sum(runs) OVER so_far)::BIGINT AS score, (sum(wickets) OVER so_far)::BIGINT AS wickets_down
FROM overs
WINDOW so_far AS (PARTITION BY inning_id ORDER BY "over")
