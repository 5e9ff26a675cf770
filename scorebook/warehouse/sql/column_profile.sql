-- Exact counts for every column of the four stored tables.
WITH cells AS (
    SELECT 'players' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'match_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM match_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'innings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM innings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deliveries', * FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, c.ordinal_position::INT AS column_no,
       count(cells.table_name) AS row_count,
       row_count - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count,
       coalesce(sum(length(cell)) FILTER (c.data_type = 'VARCHAR'), 0)::BIGINT AS total_chars
FROM information_schema.columns AS c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
WHERE c.table_name IN ('players', 'match_info', 'innings', 'deliveries')
GROUP BY 1, 2, 3
