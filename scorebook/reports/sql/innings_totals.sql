-- The score line of every innings.
SELECT i.id AS inning_id, i.match_id, i.team,
       row_number() OVER (PARTITION BY i.match_id ORDER BY i.id)::INT AS innings_no,
       coalesce(sum(d.runs_total), 0)::BIGINT AS runs,
       coalesce(sum(d.wicket), 0)::BIGINT AS wickets,
       coalesce(sum(d.wides), 0)::BIGINT AS wides,
       coalesce(sum(d.no_balls), 0)::BIGINT AS no_balls,
       coalesce(sum(d.byes), 0)::BIGINT AS byes,
       coalesce(sum(d.leg_byes), 0)::BIGINT AS leg_byes,
       count(*) FILTER (d.wides = 0 AND d.no_balls = 0) AS legal_balls,
       6 * runs / nullif(legal_balls, 0) AS run_rate,
       CASE WHEN i.target_runs > 0 THEN runs >= i.target_runs END AS target_reached
FROM innings AS i LEFT JOIN deliveries AS d ON d.inning_id = i.id
GROUP BY i.id, i.match_id, i.team, i.target_runs
