"""Streaming jobs that consume match files with the `match_files` schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.scoring import team_runs
from scorebook.functions.values import alias_columns, sum_columns
from scorebook.ingest.editions import VERSION_ORDER
from scorebook.ingest.registry import resolve_player_ids, extract_ball_player_names
from scorebook.ingest.staging import join_to_staged, stage_files
from scorebook.ingest.unnest import listed_innings, scored_balls
from scorebook.reports.teams import with_win_percentage
from scorebook.sources.documents import is_readable, is_rejected
from scorebook.streaming.sink import (
    KeyedTable,
    commit_each_batch,
    commit_deduplicated_batches,
)
from scorebook.warehouse.store import Draft, TableStore, Version

FILE_REVISIONS = KeyedTable("current_editions", ("path",))
WIN_TOTALS = KeyedTable("win_totals", ("year", "gender", "team"))


def ingest_matches(
    files: DataFrame, store: TableStore, players: DataFrame
) -> DataStreamWriter:
    """Append each document exactly once to `matches`, `innings` and `deliveries`.

    Sequential IDs would depend on arrival order, so rows are keyed by `file_id` and their position
    in the document. Names are resolved against `players`, which is not modified. Unreadable files
    are written to `rejected_files`.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        staged = stage_files(batch, "heading", "innings", "balls")
        documents = staged.where(is_readable())
        resolved = join_to_staged(
            documents,
            resolve_player_ids(extract_ball_player_names(documents), players),
            "left",
        )
        txn.append(
            matches=documents.select("file_id", "heading.*"),
            innings=listed_innings(documents, "file_id"),
            deliveries=scored_balls(resolved, "file_id"),
            rejected_files=staged.where(is_rejected()).select(*files.columns, "status"),
        )

    return commit_deduplicated_batches(files, "file_id", store, process_batch)


def ingested_innings(version: Version) -> DataFrame:
    """Return one summary row per innings written by `ingest_matches`."""
    innings_key = ["file_id", "innings_no"]
    aggregations = {
        "balls": F.count("*"),
        "runs": F.sum(team_runs()),
        "wickets": F.sum("wicket"),
        "unresolved_batters": F.count_if(F.col("batter_id").isNull()),
    }
    totals = version.deliveries.groupBy(innings_key).agg(*alias_columns(aggregations))
    innings = version.innings.join(version.read("matches"), "file_id").join(
        totals, innings_key, "left"
    )
    return innings.select(*innings_key, "season", "team", *aggregations).fillna(
        0, list(aggregations)
    )


def track_win_records(files: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain win records from the most recently published readable revision of each path.

    When a path gets a newer revision, the old result is retracted and the new one is added.
    Only the affected teams are upserted.
    """
    match_result = F.struct(
        *VERSION_ORDER,
        F.col("heading.season").alias("year"),
        "heading.gender",
        "heading.winner",
        F.array_distinct("innings.team").alias("teams"),
    )

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        snapshot = store.latest()
        documents = stage_files(batch, "heading", "innings").where(is_readable())
        latest = documents.groupBy("path").agg(F.max(match_result).alias("result"))
        changed = FILE_REVISIONS.upsert(
            txn, _filter_newer_revisions(latest.select("path", "result.*"), snapshot)
        )
        deltas = _compute_win_deltas(changed, 1)
        if FILE_REVISIONS.name in snapshot.names:
            deltas = deltas.union(
                _compute_win_deltas(
                    FILE_REVISIONS.read(snapshot, changed.select("path")), -1
                )
            )
            deltas = deltas.union(
                WIN_TOTALS.read(snapshot, deltas.select(*WIN_TOTALS.key))
            )
        totals = deltas.groupBy(*WIN_TOTALS.key).agg(
            *sum_columns("total_wins", "total_matches")
        )
        WIN_TOTALS.upsert(txn, totals)

    return commit_each_batch(files, store, process_batch)


def current_win_records(version: Version) -> DataFrame:
    """Return the records written by `track_win_records`, for teams with both wins and matches."""
    return with_win_percentage(WIN_TOTALS.read(version))


def _filter_newer_revisions(incoming: DataFrame, snapshot: Version) -> DataFrame:
    if FILE_REVISIONS.name not in snapshot.names:
        return incoming
    revision = F.struct(*VERSION_ORDER)
    existing = FILE_REVISIONS.read(snapshot, incoming.select("path")).select(
        "path", revision.alias("held")
    )
    joined = incoming.join(existing, "path", "left")
    return joined.where(F.isnull("held") | (revision > F.col("held"))).drop("held")


def _compute_win_deltas(revisions: DataFrame, sign: int) -> DataFrame:
    team_results = revisions.withColumn(
        "team", F.explode(F.array_union("teams", F.array("winner")))
    )
    is_winner = F.col("team") == F.col("winner")
    has_batted = F.array_contains("teams", F.col("team"))
    return team_results.select(
        *WIN_TOTALS.key,
        (is_winner.cast("bigint") * sign).alias("total_wins"),
        (has_batted.cast("bigint") * sign).alias("total_matches"),
    )
