"""Read folders of JSON match files or ZIP archives and assign IDs in path order.

Spark's built-in readers skip empty files and names that start with `_` or `.`. Failed downloads
often look like that and must be reported, so tasks list and read the folders directly.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize, materialize_with_metrics
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import get_shuffle_partitions
from scorebook.sources.filesystem import Location
from scorebook.sources.task_files import resolve_uri

register_pickle_by_value(__name__)

# A table store keeps its manifests in this folder. They are JSON, but not match files.
VERSIONS_FOLDER = "_versions"
STORE_MANIFEST_PATTERN = re.compile(rf"/{VERSIONS_FOLDER}/[0-9]{{10}}\.json\Z")
# Column metadata key that marks `file_id` as a position in a listing rather than a stable ID.
POSITIONAL = "positional"
OUTPUT_BATCH_BYTES = 16 << 20
OUTPUT_BATCH_ENTRIES = 50_000

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `.json` files under `folder` into the `match_files` schema, numbered from 1 by path."""
    files = _list_files_with_ids(spark, folder, ".json").repartition(
        get_shuffle_partitions(spark), "number"
    )
    return files.select(
        F.col("number").alias("file_id", metadata={POSITIONAL: True}),
        "path",
        "modified_at",
        F.arrow_udf(_read_file_contents, "binary")("path").cast("string").alias("body"),
    )


def list_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List `.zip` files at or under `folder` as `archive_id, path, size`, numbered from 1 by path.

    File contents are not read here, so archives can be of any size.
    """
    return _list_files_with_ids(spark, folder, ".zip").selectExpr(
        "number AS archive_id", "path", "size"
    )


def has_stable_ids(files: DataFrame) -> bool:
    """Return whether `file_id` is stable. IDs from a folder listing shift when a file is added."""
    return POSITIONAL not in files.schema["file_id"].metadata


def _list_files_with_ids(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the directory tree breadth-first, distributing each level's folders across tasks."""
    root = F.lit(Location(spark, folder).qualified()).alias("path")
    folders = spark.range(0, 1, numPartitions=1).select(root)
    files_by_level = []
    file_count = 0
    while True:
        entries = folders.mapInArrow(
            partial(_list_entries, suffix), from_arrow_schema(LISTING_SCHEMA)
        )
        entries, metrics = materialize_with_metrics(
            entries, all=F.count("*"), deeper=F.count_if("is_folder")
        )
        files_by_level.append(entries.where("NOT is_folder"))
        file_count += metrics["all"] - metrics["deeper"]
        if not metrics["deeper"]:
            break
        folders = entries.where("is_folder").repartition(
            get_shuffle_partitions(spark), "path"
        )
    # Fail on an empty listing so that a mistyped path cannot truncate the tables.
    if not file_count:
        raise FileNotFoundError(f"no *{suffix} file at or below {folder}")
    files = reduce(DataFrame.unionByName, files_by_level)
    return materialize(order_groups(files, [], ["path"]).numbered("number").rows)


def _list_entries(
    suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        filesystem, path = resolve_uri(uri)
        entries = [filesystem.get_file_info(path)]
        if entries[0].type == FileType.Directory:
            entries = filesystem.get_file_info(FileSelector(path))
        matching_entries = (
            (
                uri + entry.path.removeprefix(path),
                not entry.is_file,
                entry.size,
                entry.mtime,
            )
            for entry in entries
            if entry.type == FileType.Directory
            or (entry.is_file and entry.path.endswith(suffix))
            if not STORE_MANIFEST_PATTERN.search(entry.path)
        )
        while chunk := list(islice(matching_entries, OUTPUT_BATCH_ENTRIES)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(LISTING_SCHEMA))
            )


def _read_file_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for paths in batches:
        contents, buffered_bytes = [], 0
        for uri in paths.to_pylist():
            if buffered_bytes >= OUTPUT_BATCH_BYTES:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
            filesystem, path = resolve_uri(uri)
            with filesystem.open_input_file(path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
        yield pa.array(contents, pa.binary())
