"""Detection of matches that were loaded more than once, and removal of exact duplicates.

Matches are compared by fingerprint, which avoids pairwise comparisons within a duplicate group and
means no task has to hold a whole match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import salted_join
from scorebook.schemas import get_column_names
from scorebook.sources.tables import Tables
from scorebook.warehouse.store import TableStore, Version

KEY_COLUMNS = ("id", "inning_id", "match_id")

# A fingerprint uses 180 bits of each row's SHA-256, split into chunks that fit in a BIGINT.
HASH_CHUNKS = 3
HASH_CHUNK_DIGITS = 15


def repeated_matches(tables: Tables) -> DataFrame:
    """Return the matches whose `match_info` row equals another in every column except `id`.

    `heading_id` is the lowest id with the same `match_info` values. `kept_id` is the lowest id that
    also has the same innings and deliveries in the same order. `removed` is true when `kept_id`
    differs from the match's own id.
    """
    info_hashes = tables.match_info.select(
        "id", _hash_columns(*_get_value_columns("match_info")).alias("heading")
    )
    hash_groups = info_hashes.groupBy("heading").agg(
        F.min("id").alias("heading_id"), (F.count("*") > 1).alias("repeated")
    )
    candidates = salted_join(
        info_hashes, hash_groups.where("repeated"), "heading", spread_by="id"
    )
    candidates = materialize(candidates.select("id", "heading_id"))

    innings = tables.innings.join(
        candidates.selectExpr("id AS match_id"), "match_id", "left_semi"
    )
    innings = materialize(innings.withColumn("inning_id", F.col("id")))
    deliveries = tables.deliveries.join(
        innings.select("inning_id"), "inning_id", "left_semi"
    )
    innings_hashes = _fingerprint_child_rows(
        deliveries, "inning_id", _get_value_columns("deliveries")
    )
    hashed_innings = innings.join(innings_hashes, "inning_id", "left")
    value_columns = [*_get_value_columns("innings"), "listed"]
    match_hashes = _fingerprint_child_rows(
        hashed_innings, "match_id", value_columns, sized_by=innings
    )

    content_hashes = candidates.join(
        match_hashes.withColumnRenamed("match_id", "id"), "id", "left"
    )
    content_hashes = materialize(
        content_hashes.select(
            "id", "heading_id", _hash_columns("heading_id", "listed").alias("content")
        )
    )
    canonical_ids = content_hashes.groupBy("content").agg(F.min("id").alias("kept_id"))
    return salted_join(content_hashes, canonical_ids, "content", spread_by="id").select(
        "id",
        "heading_id",
        "kept_id",
        (F.col("kept_id") != F.col("id")).alias("removed"),
    )


def deduplicate_matches(source: Tables, store: TableStore) -> Version:
    """Publish the tables without exact duplicates of earlier matches, preserving row ids.

    The same commit publishes the duplicate report as the `repeated_matches` table.
    """
    with store.commit() as txn:
        txn.replace(repeated_matches=repeated_matches(source))
        duplicate_ids = (
            txn.read("repeated_matches").where("removed").selectExpr("id AS match_id")
        )
        duplicate_innings = source.innings.join(duplicate_ids, "match_id").selectExpr(
            "id AS inning_id"
        )
        deliveries = source.deliveries.join(
            materialize(duplicate_innings), "inning_id", "left_anti"
        )
        deduplicated = {
            "players": source.players,
            "match_info": source.match_info.join(
                duplicate_ids.toDF("id"), "id", "left_anti"
            ),
            "innings": source.innings.join(duplicate_ids, "match_id", "left_anti"),
            "deliveries": deliveries,
        }
        txn.replace(
            **{
                name: df.select(get_column_names(name))
                for name, df in deduplicated.items()
            }
        )
    return store.latest()


def _get_value_columns(table: str) -> list[str]:
    return [name for name in get_column_names(table) if name not in KEY_COLUMNS]


def _hash_columns(*columns: str) -> Column:
    # JSON includes field names, so null differs from '' and 0 and column boundaries are unambiguous.
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def _fingerprint_child_rows(
    df: DataFrame,
    parent_key: str,
    value_columns: list[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute a fingerprint (`listed`) per parent from its child rows' values in `id` order.

    Each row is hashed with its position, so the hashes can be combined in any order.
    """
    numbered = (
        order_groups(df, [parent_key], ["id"], sized_by).numbered("position").rows
    )
    digests = numbered.select(
        parent_key, _hash_columns("position", *value_columns).alias("digest")
    )
    chunks = (
        F.substring("digest", 1 + i * HASH_CHUNK_DIGITS, HASH_CHUNK_DIGITS)
        for i in range(HASH_CHUNKS)
    )
    xor_aggregates = (
        F.bit_xor(F.conv(chunk, 16, 10).cast("bigint")) for chunk in chunks
    )
    return digests.groupBy(parent_key).agg(F.array(*xor_aggregates).alias("listed"))
