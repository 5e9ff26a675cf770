"""Ad hoc SQL queries over the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from scorebook.schemas import STORED_TABLES
from scorebook.sources.tables import Tables

VIEWS = {**{name: name for name in STORED_TABLES}, "matches": "match_info"}

DISMISSALS_BY_BOWLER_SQL = """
    WITH counted AS (
        SELECT coalesce(i.team, '') AS team,
               d.bowler_id,
               coalesce(d.wicket_kind, '') AS wicket_kind,
               count(*) AS dismissals,
               count(DISTINCT m.id) AS match_count
        FROM match_info AS m
        JOIN innings AS i ON i.match_id = m.id
        JOIN deliveries AS d ON d.inning_id = i.id
        WHERE m.season = :season AND d.wicket = 1
        GROUP BY ALL
    )
    SELECT team, p.name AS bowler, wicket_kind, dismissals, match_count
    FROM counted JOIN players AS p ON p.registry = bowler_id
"""


def run_sql(
    tables: Tables,
    statement: str,
    parameters: Mapping[str, object] | list | None = None,
) -> DataFrame:
    """Run Spark SQL over `players`, `match_info` (alias `matches`), `innings` and `deliveries`.

    Use named markers (`:name`) with a mapping and positional markers (`?`) with a list. Parameters
    are always bound as values and never interpolated into the statement.
    """
    for view, table in VIEWS.items():
        tables.read(table).createOrReplaceTempView(view)
    return tables.spark.sql(statement, args=parameters)
