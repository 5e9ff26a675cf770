-- Nulls, defaults, distinct values, skew and range for every column of the four stored tables.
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
), tallies AS (
    SELECT c.table_name, c.column_name, cell, count(cells.table_name) AS times,
           if(c.data_type = 'VARCHAR', cell, NULL) AS as_text,
           if(c.data_type = 'VARCHAR', NULL, cell)::DOUBLE AS as_number
    FROM information_schema.columns AS c
    LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
    WHERE c.table_name IN ('players', 'match_info', 'innings', 'deliveries')
    GROUP BY c.table_name, c.column_name, c.data_type, cell
)
SELECT table_name, column_name, sum(times)::BIGINT AS row_count,
       sum(if(cell IS NULL, times, 0))::BIGINT AS null_count,
       sum(if(as_text = '' OR as_number = 0, times, 0))::BIGINT AS default_count,
       count(cell) AS distinct_count, max(if(cell IS NULL, 0, times)) AS top_count,
       min(as_text) AS min_text, max(as_text) AS max_text,
       min(as_number) AS min_number, max(as_number) AS max_number
FROM tallies
GROUP BY ALL
