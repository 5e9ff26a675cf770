-- Each official's matches per role, and the share of lbw among their wickets.
WITH duties AS (
    SELECT id, umpire1 AS name, 'umpire' AS role FROM match_info
    UNION SELECT id, umpire2, 'umpire' FROM match_info
    UNION SELECT id, tv_umpire, 'tv_umpire' FROM match_info
    UNION SELECT id, reserve_umpire, 'reserve_umpire' FROM match_info
    UNION SELECT id, match_referee, 'match_referee' FROM match_info
)
SELECT o.name, o.role, p.registry, count(DISTINCT o.id) AS match_count, count(d.id) AS wickets,
       count(*) FILTER (d.wicket_kind = 'lbw') AS lbws, lbws / nullif(wickets, 0) AS lbw_share
FROM duties AS o
LEFT JOIN deliveries AS d ON d.match_id = o.id AND d.wicket = 1
LEFT JOIN players AS p ON p.name = o.name
WHERE o.name <> ''
GROUP BY o.name, o.role, p.registry
