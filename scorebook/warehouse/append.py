"""Incremental, append-only loading of individual match files into the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.ingest.registry import accept_players, resolve
from scorebook.ingest.staging import stage_files
from scorebook.operators.scratch import scratch_scope
from scorebook.sources.documents import is_rejected
from scorebook.sources.files import has_stable_ids
from scorebook.warehouse.load import highest, last_ids, match_origins, table_rows
from scorebook.warehouse.store import TableStore, Version


def append_files(store: TableStore, files: DataFrame) -> Version:
    """Load the files that have not been processed yet, each document as a new match.

    Ids continue from the highest stored ones. The same commit records the files in `seen_files`,
    which makes the load idempotent. `file_matches` maps each file to its match, and
    `rejected_files` holds the unreadable ones.

    File ids from a folder listing shift when a file is added, so such files are identified by path
    and content hash, and new ones get ids above the highest one in `seen_files`.
    """
    with scratch_scope(store.spark), store.commit() as txn:
        incoming = files.withColumn("digest", F.xxhash64("body"))
        if "seen_files" in txn.names:
            seen = txn.read("seen_files")
            if has_stable_ids(files):
                incoming = incoming.join(seen, "file_id", "left_anti")
            else:
                incoming = incoming.join(seen, ["path", "digest"], "left_anti")
                incoming = incoming.withColumn(
                    "file_id", F.col("file_id") + highest(seen, "file_id")
                )
        staged = stage_files(incoming)
        if "seen_files" not in txn.names or not staged.isEmpty():
            documents = resolve(staged, txn.players, last_ids(txn))
            txn.append(
                file_matches=match_origins(documents, "file_id", "balls_before"),
                seen_files=staged.select(
                    "file_id", "path", "digest", "status"
                ).distinct(),
                rejected_files=get_new_rejects(txn, staged.where(is_rejected())),
                **table_rows(documents),
            )
    return store.latest()


def appended_deliveries(version: Version) -> DataFrame:
    """Return the deliveries loaded by `append_files`, each with its source `file_id`."""
    # Exclude older orphaned deliveries whose match id has since been assigned to an appended file.
    deliveries = version.deliveries.join(version.read("file_matches"), "match_id")
    deliveries = deliveries.where(F.col("id") > F.col("balls_before"))
    return deliveries.select(
        "id",
        "inning_id",
        "match_id",
        "batter_id",
        "bowler_id",
        "runs_total",
        "wicket",
        "file_id",
    )


def merge_players(store: TableStore, files: DataFrame) -> Version:
    """Insert players from the files' registries whose name and identifier are both unused.

    `player_origins` records the source file of each new player.
    """
    with scratch_scope(store.spark), store.commit() as txn:
        new_players = accept_players(stage_files(files, "people"), txn.players)
        if "player_origins" not in txn.names or not new_players.isEmpty():
            txn.append(
                players=new_players.select("name", "registry"),
                player_origins=new_players.selectExpr(
                    "name", "entry.load_order.file_id AS added_by"
                ),
            )
    return store.latest()


def merged_players(version: Version) -> DataFrame:
    """Return all players, with `added_by` set to the source file if merged and null otherwise."""
    return version.players.join(version.read("player_origins"), "name", "left")


def get_new_rejects(version: Version, rejected: DataFrame) -> DataFrame:
    """Return one row per rejected file that is not yet in the `rejected_files` table."""
    rejects = rejected.select("file_id", "path", "modified_at", "status", "body")
    if "rejected_files" in version.names:
        rejects = rejects.join(
            version.read("rejected_files"), ["file_id", "path"], "left_anti"
        )
    return rejects.dropDuplicates(["file_id"])
