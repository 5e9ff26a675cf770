"""Data cleaning for values that can be derived from other data in the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import is_non_empty
from scorebook.operators.scratch import materialize, scratch_scope
from scorebook.operators.skew import salted_join
from scorebook.schemas import get_column_names
from scorebook.sources.tables import Tables
from scorebook.warehouse.store import TableStore, Version

REPAIR_LOG_TABLE = "repairs"
# A column named `new_<name>` holds the repaired value of column `<name>`.
NEW_VALUE_PREFIX = "new_"


def repair(source: Tables, store: TableStore) -> Version:
    """Publish repaired copies of `match_info` and `deliveries`, and the `repairs` change log.

    The log has the `table_name, row_id, column_name, old_value, new_value` of every changed cell.
    """
    with scratch_scope(store.spark):
        matches = materialize(_repair_matches(source.match_info, source.innings))
        deliveries = _repair_deliveries(source.deliveries)
        # Predicate pushdown lets the scan skip files that have no nulls in these columns.
        missing_runs = deliveries.where(
            F.isnull("runs_batter") | F.isnull("runs_total")
        )
        return store.publish(
            match_info=_apply_repairs("match_info", matches),
            deliveries=_apply_repairs("deliveries", deliveries),
            **{
                REPAIR_LOG_TABLE: _build_change_log("match_info", matches).union(
                    _build_change_log("deliveries", missing_runs)
                )
            },
        )


def _repair_matches(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Normalize winner names, strip the city suffix from venues, then fill in missing cities."""
    matches = match_info.join(
        _normalize_winners(match_info, innings), "id", "left"
    ).withColumns(
        {
            "new_winner": F.coalesce("team", "winner"),
            "new_venue": _strip_city_from_venue(),
        }
    )
    with_location = matches.where(is_non_empty("new_venue") & is_non_empty("city"))
    city_lookup = with_location.groupBy("new_venue").agg(
        _unique_value_or_null("city").alias("usual_city")
    )
    venues = match_info.select(_strip_city_from_venue().alias("new_venue"))
    matches = salted_join(
        matches, city_lookup, "new_venue", "left", spread_by="id", sized_by=venues
    )
    imputed_city = F.when(~is_non_empty("city"), F.col("usual_city"))
    return matches.withColumn("new_city", F.coalesce(imputed_city, "city"))


def _normalize_winners(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return per match `id` the unique `team` equal to its winner after trimming and lowercasing."""
    teams = innings.where(is_non_empty("team")).selectExpr("match_id AS id", "team")
    winners = match_info.where(is_non_empty("winner")).select("id", "winner")
    candidates = teams.join(winners, "id").where(
        F.lower(F.trim("team")) == F.lower(F.trim("winner"))
    )
    return candidates.groupBy("id").agg(_unique_value_or_null("team").alias("team"))


def _strip_city_from_venue() -> Column:
    venue, city = F.col("venue"), F.col("city")
    venue_prefix = F.left(venue, F.length(venue) - F.length(city))
    venue_name = F.regexp_extract(venue_prefix, r"(?s)\A(.+),[ \r\n]*\z", 1)
    return F.when(
        is_non_empty(city) & venue.endswith(city) & (venue_name != ""), venue_name
    ).otherwise(venue)


def _repair_deliveries(deliveries: DataFrame) -> DataFrame:
    """Derive a null `runs_batter` or `runs_total` from the other column and `runs_extra`."""

    def cast_valid_runs(runs: Column) -> Column:
        return F.when(runs >= 0, runs.try_cast("int"))

    batter_runs = F.col("runs_batter")
    total_runs = F.col("runs_total")
    extras = F.col("runs_extra").cast("bigint")
    return deliveries.withColumns(
        {
            "new_runs_batter": F.coalesce(
                batter_runs, cast_valid_runs(total_runs - extras)
            ),
            "new_runs_total": F.coalesce(
                total_runs, cast_valid_runs(batter_runs + extras)
            ),
        }
    )


def _unique_value_or_null(column: str) -> Column:
    return F.when(F.min(column) == F.max(column), F.min(column))


def _get_repairable_columns(df: DataFrame) -> list[str]:
    return [
        name.removeprefix(NEW_VALUE_PREFIX)
        for name in df.columns
        if name.startswith(NEW_VALUE_PREFIX)
    ]


def _apply_repairs(table: str, df: DataFrame) -> DataFrame:
    repaired_columns = {
        name: F.col(NEW_VALUE_PREFIX + name) for name in _get_repairable_columns(df)
    }
    return df.withColumns(repaired_columns).select(get_column_names(table))


def _build_change_log(table: str, df: DataFrame) -> DataFrame:
    change_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("old_value"),
            F.col(NEW_VALUE_PREFIX + name).cast("string").alias("new_value"),
        )
        for name in _get_repairable_columns(df)
    )
    key_columns = F.lit(table).alias("table_name"), F.col("id").alias("row_id")
    unpivoted = df.select(*key_columns, F.inline(F.array(*change_structs)))
    return unpivoted.where("old_value IS DISTINCT FROM new_value")
