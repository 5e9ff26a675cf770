-- First-innings totals per venue and format.
WITH totals AS (
    SELECT i.match_id, sum(coalesce(d.runs_total, 0))::BIGINT AS total
    FROM (SELECT match_id, min(id) AS id FROM innings GROUP BY match_id) AS i
    JOIN deliveries AS d ON d.inning_id = i.id
    GROUP BY ALL
)
SELECT venue, coalesce(match_type, '') AS match_type, count(*) AS match_count,
       avg(total) AS mean_total, stddev_samp(total) AS spread,
       quantile_cont(total, 0.25) AS p25, quantile_cont(total, 0.5) AS p50,
       quantile_cont(total, 0.75) AS p75, max(total) AS highest
FROM totals JOIN match_info ON id = match_id
WHERE venue <> ''
GROUP BY ALL
