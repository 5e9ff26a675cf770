-- Every stored cell for which the tables themselves show the right value.
WITH matches AS (
    SELECT *, coalesce(
        CASE WHEN city <> '' AND ends_with(venue, city) THEN nullif(
            regexp_extract(left(venue, length(venue) - length(city)), '(?s)^(.+),[ \r\n]*$', 1), ''
        ) END, venue) AS ground
    FROM match_info
)
SELECT 'match_info' AS table_name, m.id AS row_id, 'winner' AS column_name,
       winner AS old_value, min(team) AS new_value
FROM matches AS m JOIN innings ON match_id = m.id AND lower(trim(team, ' ')) = lower(trim(winner, ' '))
WHERE winner <> '' AND team <> ''
GROUP BY m.id, winner
HAVING count(DISTINCT team) = 1 AND min(team) <> winner
UNION ALL
SELECT 'match_info', id, 'venue', venue, ground FROM matches WHERE ground <> venue
UNION ALL
SELECT 'match_info', m.id, 'city', m.city, min(other.city)
FROM matches AS m JOIN matches AS other USING (ground)
WHERE coalesce(m.city, '') = '' AND ground <> '' AND other.city <> ''
GROUP BY m.id, m.city
HAVING count(DISTINCT other.city) = 1
UNION ALL
SELECT 'deliveries', id, if(runs_total IS NULL, 'runs_total', 'runs_batter'), NULL, runs::VARCHAR
FROM (
    SELECT *, coalesce(runs_total::BIGINT - runs_extra, runs_batter::BIGINT + runs_extra) AS runs
    FROM deliveries WHERE runs_batter IS NULL OR runs_total IS NULL
)
WHERE runs BETWEEN 0 AND 2147483647
