"""Upsert corrected match documents into the stored tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import is_non_empty, or_blank, or_zero
from scorebook.ingest.editions import VERSION_ORDER
from scorebook.ingest.registry import ResolvedDocuments, resolve
from scorebook.ingest.staging import IdHighWaterMarks, join_to_staged, stage_files
from scorebook.operators.ordering import order_groups, top_n_per_group
from scorebook.operators.parallel import run_concurrently
from scorebook.operators.scratch import materialize, scratch_scope
from scorebook.operators.shards import materialize_sharded
from scorebook.sources.documents import is_readable, is_rejected
from scorebook.warehouse.append import get_new_rejects
from scorebook.warehouse.load import highest, last_ids, match_contents, table_rows
from scorebook.warehouse.store import Draft, TableStore, Version

# The match ID column of each table.
MATCH_KEYS = {"match_info": "id", "innings": "match_id", "deliveries": "match_id"}
# Every read of a table filters on the names of its retired files, so that list must stay short.
MAX_RETIRED_FILES = 10_000


def upsert_matches(store: TableStore, files: DataFrame) -> Version:
    """Upsert the matches in `files`, replacing existing matches and inserting new ones.

    The natural key of a match is its date, venue, event, match number, gender and type. The most
    recently published document per key wins. A replaced match keeps its ID and gets new innings and
    balls. Unreadable files, and documents without a date or a venue, go to `rejected_files`.

    The `applied_editions` table records the source file of each match, so reprocessing the same
    file or an older one is a no-op.
    """
    with scratch_scope(store.spark), store.commit() as txn:
        staged = stage_files(files)
        is_missing_key = is_readable() & ~(
            is_non_empty("heading.date") & is_non_empty("heading.venue")
        )
        status = F.when(is_missing_key, "no_identity").otherwise(F.col("status"))
        staged = staged.withColumn("status", status)

        max_ids = last_ids(txn)
        # An ID referenced by an orphaned ball must not be assigned to a new innings.
        max_ids = replace(
            max_ids, innings=max(max_ids.innings, highest(txn.deliveries, "inning_id"))
        )
        targets = _resolve_target_ids(staged, txn, max_ids.matches)
        documents = _one_document_per_target(staged, targets, txn.players, max_ids)
        rejects = staged.where(is_rejected()).select("file_id", "status").distinct()

        _remove_matches(txn, targets.select("id"))
        txn.append(
            **table_rows(documents),
            applied_editions=targets.select("id", "outcome", "modified_at", "file_id"),
            rejected_files=get_new_rejects(txn, files.join(rejects, "file_id")),
        )
    return store.latest()


def upsert_outcomes(version: Version) -> DataFrame:
    """Return each match with its counts and upsert outcome: `kept`, `updated` or `inserted`."""
    matches = match_contents(version).join(
        _get_applied_revisions(version), "id", "left"
    )
    return matches.fillna("kept", "outcome").select(
        "id", "outcome", "file_id", "winner", "innings_count", "balls", "runs"
    )


def _match_natural_key() -> Column:
    string_columns = ("date", "venue", "event_name", "gender", "match_type")
    return F.struct(*map(or_blank, string_columns), or_zero("match_number")).alias(
        "identity"
    )


def _newest(revisions: DataFrame, key: str) -> DataFrame:
    return top_n_per_group(
        revisions, [key], [F.desc(column) for column in VERSION_ORDER]
    )


def _get_applied_revisions(version: Version) -> DataFrame:
    return _newest(version.read("applied_editions"), "id")


def _resolve_target_ids(
    staged: DataFrame, version: Version, last_match_id: int
) -> DataFrame:
    """Map each latest document to its target match `id`, or to several if the store has duplicates."""
    revisions = staged.where(is_readable()).select(
        "doc_key", *VERSION_ORDER, "heading.*"
    )
    latest = _newest(
        revisions.select("doc_key", *VERSION_ORDER, _match_natural_key()), "identity"
    )
    matched = latest.join(
        version.match_info.select(_match_natural_key(), "id"), "identity", "left"
    )
    if "applied_editions" in version.names:
        revision = F.struct(*VERSION_ORDER)
        applied = _get_applied_revisions(version).select("id", revision.alias("held"))
        is_newer = F.col("held").isNull() | (revision > F.col("held"))
        matched = matched.join(applied, "id", "left").where(is_newer)
    matched = materialize(matched.select("doc_key", *VERSION_ORDER, "id"))

    updated = matched.where(F.col("id").isNotNull()).withColumn(
        "outcome", F.lit("updated")
    )
    new = (
        order_groups(matched.where(F.col("id").isNull()), [], ["file_id"])
        .numbered("position")
        .rows
    )
    inserted = new.withColumns(
        {"id": new.position + last_match_id, "outcome": F.lit("inserted")}
    )
    return materialize(updated.unionByName(inserted.drop("position")))


def _one_document_per_target(
    staged: DataFrame, targets: DataFrame, players: DataFrame, max_ids: IdHighWaterMarks
) -> ResolvedDocuments:
    target_docs = join_to_staged(staged, targets.select("doc_key", "id"))
    target_docs = target_docs.withColumn("load_order", F.struct("file_id", "id"))
    documents = resolve(materialize_sharded(target_docs, "doc_key"), players, max_ids)
    return replace(
        documents, numbered=documents.numbered.withColumn("match_id", F.col("id"))
    )


def _remove_matches(txn: Draft, match_ids: DataFrame) -> None:
    """Delete matches using copy-on-write, rewriting only the files that contain their rows.

    If that would exceed `MAX_RETIRED_FILES`, rewrite the whole table, leaving no retired files.
    """

    def delete_from(table: str) -> None:
        df = txn.read(table)
        key = MATCH_KEYS[table]
        retired = txn.retired_files(table)
        delete_keys = match_ids.toDF(key)

        def exclude_deleted(source_df: DataFrame) -> dict[str, DataFrame]:
            return {
                table: source_df.join(delete_keys, key, "left_anti").select(df.columns)
            }

        file_col = F.substring_index("_metadata.file_path", "/", -3).alias("file")
        affected_df = (
            df.select(key, file_col)
            .join(delete_keys, key, "left_semi")
            .select("file")
            .distinct()
        )
        remaining_capacity = max(MAX_RETIRED_FILES - len(retired), 0)
        affected_files = [row.file for row in affected_df.take(remaining_capacity + 1)]
        if len(affected_files) > remaining_capacity:
            txn.replace(**exclude_deleted(df))
        elif affected_files:
            txn.set_retired_files(table, retired + affected_files)
            txn.append(**exclude_deleted(txn.read_parts(table, affected_files)))

    run_concurrently(
        txn.spark, [lambda table=table: delete_from(table) for table in MATCH_KEYS]
    )
