"""Validation of incoming files, splitting them into accepted and rejected tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.scratch import scratch_scope
from scorebook.operators.shards import SHARD_COL
from scorebook.sources.documents import is_readable, is_rejected, parse_documents
from scorebook.warehouse.store import TableStore, Version


def validate_files(store: TableStore, files: DataFrame) -> Version:
    """Publish `accepted_files` and `rejected_files`, deduplicated by file, with bodies unchanged.

    The `verdicts` table records each file's status (see `parse_documents`) and arrival count.
    """
    with scratch_scope(store.spark):
        parsed = parse_documents(files, parts=()).drop("doc_key", SHARD_COL)
        arrival_count = F.count("*").alias("arrivals")
        return store.publish(
            verdicts=parsed.groupBy("file_id", "path", "status").agg(arrival_count),
            accepted_files=parsed.where(is_readable())
            .drop("status")
            .dropDuplicates(["file_id"]),
            rejected_files=parsed.where(is_rejected()).dropDuplicates(["file_id"]),
        )
