-- The mean runs still to come from every situation in a first innings.
WITH situations AS (
    SELECT m.overs, d.inning_id,
           count(*) FILTER (d.wides = 0 AND d.no_balls = 0) OVER earlier // 6 AS overs_done,
           coalesce(sum(d.wicket) OVER earlier, 0) AS wickets_down,
           sum(coalesce(d.runs_total, 0)) OVER (PARTITION BY d.inning_id ORDER BY d.id DESC) AS to_come
    FROM (SELECT match_id, min(id) AS id FROM innings GROUP BY match_id) AS i
    JOIN match_info AS m ON m.id = i.match_id
    JOIN deliveries AS d ON d.inning_id = i.id
    WHERE m.overs > 0 AND m.winner <> ''
    WINDOW earlier AS (
        PARTITION BY d.inning_id ORDER BY d.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT overs, overs_done::INT AS overs_done, wickets_down::INT AS wickets_down, count(*) AS balls,
       count(DISTINCT inning_id) AS innings_count, avg(to_come) AS mean_runs_to_come
FROM situations
GROUP BY ALL
