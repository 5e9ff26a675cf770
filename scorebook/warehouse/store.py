"""A versioned store of Parquet tables with atomic multi-table commits.

Spark commits one table at a time, and an overwrite deletes before it writes. Jobs therefore never
modify published files. They write new directories and then publish a small manifest that lists the
paths making up each table:

    <folder>/deliveries/<unique name>/part-*.parquet
    <folder>/_versions/0000000002.json

A job that fails before publishing deletes its new directories. A killed job leaves orphan files
that no manifest references; see `ledger` and `vacuum`.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.operators.parallel import run_concurrently
from scorebook.schemas import STORED_TABLES
from scorebook.sources.files import VERSIONS_FOLDER
from scorebook.sources.filesystem import Location
from scorebook.sources.tables import TableFolder, Tables
from scorebook.warehouse.ledger import Ledger
from scorebook.warehouse.skipping import data_skipping_options


class Version(Tables):
    """A snapshot of a store's tables as of one commit. Later commits do not affect it."""

    def __init__(self, spark: SparkSession, folder: str, manifest: dict):
        self.spark = spark
        self.folder = folder
        self._listing = manifest

    @property
    def number(self) -> int:
        """The number of commits up to this version; 0 for an empty store."""
        return self._listing["number"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata committed along with the tables, such as a job's progress."""
        return self._listing["notes"]

    @property
    def names(self) -> list[str]:
        return list(self._listing["tables"])

    def parts(self, name: str) -> list[str]:
        """Return a table's data directories, relative to the store root."""
        if name not in self.names:
            raise ValueError(f"no table {name!r} in {self.folder}; it has {self.names}")
        return list(self._listing["tables"][name]["parts"])

    def retired_files(self, name: str) -> list[str]:
        """Return the logically deleted files in a table's parts, relative to the store root."""
        return list(self._listing["tables"][name].get("retired", []))

    def read(self, name: str) -> DataFrame:
        df = self.read_parts(name, self.parts(name))
        retired_names = [file.rpartition("/")[2] for file in self.retired_files(name)]
        # Spark gives every file a unique name, and pushes this filter down to the file listing.
        return (
            df.where(~F.col("_metadata.file_name").isin(retired_names))
            if retired_names
            else df
        )

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._listing["tables"][name]["schema"])
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder}/{part}" for part in parts))


class Draft(Version):
    """The next, uncommitted version. Its writes are visible only within the transaction."""

    def __init__(self, spark: SparkSession, folder: str, manifest: dict):
        super().__init__(spark, folder, manifest)
        self._ledger = Ledger(spark, folder)
        self._new_parts = []

    def clear(self) -> None:
        """Drop all existing tables from this version."""
        self._listing["tables"].clear()

    def replace(self, options: Mapping | None = None, /, **tables: DataFrame) -> None:
        """Overwrite tables. `options` are passed to Spark's Parquet writer."""
        for name, part in self._write(tables, options or {}).items():
            self.set_parts(name, [part], tables[name].schema)

    def append(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Append rows to tables, creating them if needed. Return the new rows, read from storage."""
        appended = {}
        for name, part in self._write(tables, {}).items():
            entry = self._listing["tables"].setdefault(name, {"parts": []})
            entry.update(
                parts=[*entry["parts"], part], schema=tables[name].schema.jsonValue()
            )
            appended[name] = self.read_parts(name, [part])
        return appended

    def new_part(self, name: str) -> str:
        """Allocate a unique data directory path for a table, relative to the store root."""
        part = f"{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        self._ledger.enter(part)
        self._new_parts.append(part)
        return part

    def set_retired_files(self, name: str, files: list[str]) -> None:
        """Logically delete individual files from a table without listing the remaining ones."""
        self._listing["tables"][name]["retired"] = sorted(files)

    def set_parts(self, name: str, parts: list[str], schema: StructType) -> None:
        self._listing["tables"][name] = {"parts": parts, "schema": schema.jsonValue()}

    def abandon(self) -> None:
        """Roll back by deleting this transaction's files. It must not be committed afterwards."""
        while self._new_parts:
            self._ledger.remove(self._new_parts.pop())

    def _write(self, tables: dict[str, DataFrame], options: Mapping) -> dict[str, str]:
        parts = {name: self.new_part(name) for name in tables}

        def write_table(name: str) -> None:
            df = tables[name]
            writer = df.write.options(**data_skipping_options(df.columns)).options(
                **options
            )
            writer.parquet(f"{self.folder}/{parts[name]}")

        run_concurrently(self.spark, [partial(write_table, name) for name in tables])
        return parts


class TableStore:
    """A multi-reader, single-writer table store. Of two concurrent commits, the later one fails."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def latest(self) -> Version:
        return Version(self.spark, self.folder, self._latest_listing())

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Open a transaction and commit it on exit, unless the block raises or changes nothing."""
        latest_manifest = self._latest_listing()
        base_manifest = {**latest_manifest, "number": latest_manifest["number"] + 1}
        manifest = deepcopy(base_manifest)
        txn = Draft(self.spark, self.folder, manifest)
        try:
            yield txn
        except Exception:
            txn.abandon()
            raise
        if manifest != base_manifest:
            self._versions(f"{manifest['number']:010d}.json").publish_text(
                json.dumps(manifest)
            )

    def publish(self, **tables: DataFrame) -> Version:
        """Overwrite tables in a single commit."""
        with self.commit() as txn:
            txn.replace(**tables)
        return self.latest()

    def start_from(
        self,
        source: Tables,
        names: tuple[str, ...] = tuple(STORED_TABLES),
        instalments: int = 1,
    ) -> None:
        """Initialize the store, if it is empty, with a copy of the source tables in one commit.

        Each table is split into `instalments` hash buckets, which are appended separately.
        """
        if self.latest().number:
            return
        tables = {name: source.read(name) for name in names}

        def filter_bucket(df: DataFrame, bucket: int) -> DataFrame:
            return df.where(
                F.pmod(F.xxhash64(df.columns[0]), F.lit(instalments)) == bucket
            )

        with self.commit() as txn:
            for bucket in range(instalments):
                txn.append(
                    **{name: filter_bucket(df, bucket) for name, df in tables.items()}
                )

    def _latest_listing(self) -> dict:
        manifest_names = self._versions().names()
        if not manifest_names:
            return {"number": 0, "tables": {}, "notes": {}}
        return json.loads(self._versions(manifest_names[-1]).read_text())

    def _versions(self, name: str = "") -> Location:
        return Location(self.spark, f"{self.folder}/{VERSIONS_FOLDER}/{name}")


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the latest store version in `folder`, falling back to plain `<name>.parquet` tables."""
    version = TableStore(spark, folder).latest()
    return version if version.number else TableFolder(spark, folder)
