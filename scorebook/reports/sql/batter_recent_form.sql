-- Each batter's form going into every match, from earlier days only.
WITH knocks AS (
    SELECT d.batter_id, d.match_id, try_cast(m.date AS DATE) AS played_on,
           count(*) AS balls, sum(coalesce(d.runs_batter, 0))::BIGINT AS runs
    FROM deliveries AS d JOIN match_info AS m ON m.id = d.match_id
    WHERE d.batter_id IS NOT NULL
      AND regexp_full_match(m.date, '\d{4}-\d{2}-\d{2}') AND try_cast(m.date AS DATE) IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT k.batter_id, k.match_id, k.balls, k.runs,
           e.balls AS old_balls, e.runs AS old_runs, k.played_on - e.played_on AS age,
           row_number() OVER (
               PARTITION BY k.batter_id, k.match_id ORDER BY e.played_on DESC, e.match_id DESC
           ) AS recency
    FROM knocks AS k LEFT JOIN knocks AS e ON e.batter_id = k.batter_id AND e.played_on < k.played_on
)
SELECT batter_id, match_id, balls, runs,
       count(age) AS earlier_matches,
       100 * sum(old_runs) FILTER (recency <= 5)
           / sum(old_balls) FILTER (recency <= 5) AS last5_strike_rate,
       coalesce(sum(old_runs) FILTER (age <= 365), 0)::BIGINT AS runs_365d,
       min(age)::INT AS days_since
FROM history
GROUP BY batter_id, match_id, balls, runs
