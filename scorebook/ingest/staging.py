"""Parse documents once and assign dense surrogate keys to their rows in load order.

A *staged* table is the output of `parse_documents` plus `load_order`, a struct that sorts documents
in the order they are loaded. Its `doc_key` is unique even across duplicate input rows. Per-document
results are joined back with `join_to_staged`, so the parsed balls are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize
from scorebook.operators.shards import join_colocated
from scorebook.sources.archives import unpack_archives
from scorebook.sources.documents import (
    COUNTED_PARTS,
    DOCUMENT_PARTS,
    is_readable,
    parse_documents,
)


@dataclass(frozen=True)
class IdHighWaterMarks:
    """The highest ids already in use. New ids continue from them."""

    matches: int = 0
    innings: int = 0
    balls: int = 0


def stage_files(files: DataFrame, *parts: str) -> DataFrame:
    """Stage rows of `match_files`, parsing the given document parts (default: all).

    The `body` is kept for rejected files only.
    """
    parsed = parse_documents(files, parts or DOCUMENT_PARTS, keep_bodies=False)
    return parsed.withColumn("load_order", F.struct("file_id"))


def stage_archives(archives: DataFrame) -> DataFrame:
    """Stage the entries of `unpack_archives`. The `content` is kept for rejected members only.

    Each member is parsed in the task that decompresses it, so its text is never shuffled.
    """
    entries = unpack_archives(archives)
    parsed = parse_documents(entries, keep_bodies=False, columns=("member", "content"))
    return parsed.withColumn("load_order", F.struct("archive_id", "member_no"))


def join_to_staged(
    staged: DataFrame, per_document: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-document rows to staged documents on `doc_key` without shuffling the documents."""
    return join_colocated(staged, per_document, "doc_key", how)


def deduplicate_staged_documents(staged: DataFrame) -> DataFrame:
    """Return the readable rows of a staged table, deduplicated by `load_order`."""
    readable = staged.where(is_readable())
    first_keys = readable.groupBy("load_order").agg(F.min("doc_key").alias("doc_key"))
    return join_to_staged(readable, first_keys.select("doc_key"), "left_semi")


def assign_document_keys(
    staged: DataFrame, high_water_marks: IdHighWaterMarks = IdHighWaterMarks()
) -> DataFrame:
    """Return the `doc_key` and a sequential `match_id` for each distinct readable document.

    If innings and balls were staged, `innings_before` and `balls_before` hold their cumulative
    counts over earlier documents, so a row's id is that offset plus its position in its document.
    Only the per-document counts are sorted globally; the balls themselves are never sorted.
    """
    staged_parts = [name for name in COUNTED_PARTS if name in staged.columns]
    counts = staged.where(is_readable()).groupBy("load_order")
    counts = counts.agg(
        F.min("doc_key").alias("doc_key"),
        *(F.min(f"{name}_count").alias(name) for name in staged_parts),
    )
    running_totals = order_groups(counts, [], ["load_order"]).running_sum(
        position=F.lit(1), **{f"{name}_so_far": name for name in staged_parts}
    )
    keys = running_totals.rows.select(
        "doc_key",
        (F.col("position") + high_water_marks.matches).alias("match_id"),
        *(
            (
                F.col(f"{name}_so_far") - F.col(name) + getattr(high_water_marks, name)
            ).alias(f"{name}_before")
            for name in staged_parts
        ),
    )
    return materialize(keys)


def stage_files_with_keys(files: DataFrame, *parts: str) -> DataFrame:
    """Stage the readable documents in `match_files` and assign keys from 1 in `file_id` order."""
    staged = stage_files(files, *parts)
    return join_to_staged(staged, assign_document_keys(staged))
