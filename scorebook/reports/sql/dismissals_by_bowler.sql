-- Who dismissed each team's batters in season 2019/20, and how.
SELECT coalesce(i.team, '') AS team, p.name AS bowler, coalesce(d.wicket_kind, '') AS wicket_kind,
       count(*) AS dismissals, count(DISTINCT i.match_id) AS match_count
FROM deliveries AS d
JOIN innings AS i ON i.id = d.inning_id
JOIN players AS p ON p.registry = d.bowler_id
WHERE d.wicket = 1 AND i.match_id IN (SELECT id FROM match_info WHERE season = '2019/20')
GROUP BY ALL
