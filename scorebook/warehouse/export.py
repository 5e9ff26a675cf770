"""Lossless export of the stored tables to JSON Lines.

Every line includes the column names, null is distinct from '', and line breaks inside values are
escaped. The repeated names make up three quarters of the text, so the files are gzipped. Gzip is
not splittable, so large tables are written as multiple files.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.parallel import run_concurrently
from scorebook.schemas import STORED_TABLES, get_schema_ddl
from scorebook.sources.filesystem import Location
from scorebook.sources.tables import Tables

# Sidecar file written next to the data, so that even an empty table has a schema.
COLUMNS_FILE = "_columns.txt"
ROWS_PER_FILE = 250_000


class ExportFolder(Tables):
    """Reads the tables written by `export_tables`, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.json(
            f"{self._folder}/{name}", get_schema_ddl(name), mode="FAILFAST"
        )


def export_tables(
    source: Tables,
    folder: str,
    names: Iterable[str] = STORED_TABLES,
    compression: str = "gzip",
) -> ExportFolder:
    """Write each named table to `<folder>/<name>`, which must not exist yet.

    With `compression="none"` the files are plain text, and over ten times as large.
    """
    tables = {name: source.read(name) for name in names}
    options = {"maxRecordsPerFile": ROWS_PER_FILE, "zlib.compress.level": "THREE"}

    def write_table(name: str) -> None:
        writer = tables[name].write.options(**options)
        writer.json(f"{folder}/{name}", compression=compression, ignoreNullFields=False)
        Location(source.spark, f"{folder}/{name}/{COLUMNS_FILE}").publish_text(
            get_schema_ddl(name)
        )

    run_concurrently(source.spark, [partial(write_table, name) for name in tables])
    return ExportFolder(source.spark, folder)
