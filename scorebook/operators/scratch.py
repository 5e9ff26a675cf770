"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Loops and plans that reuse an expensive result write it as Parquet and read it back. This truncates
the lineage in a way that survives executor loss, enables column pruning in later steps, and gives
the optimizer accurate size statistics when it chooses between a broadcast and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.values import alias_columns
from scorebook.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_folder().name
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/scorebook/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the `with` block when it exits.

    Use this only when all outputs are written before the block exits, as in a streaming micro-batch.
    """
    folder = new_folder_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, folder).delete()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a temporary path, deleted when the enclosing `scratch_scope` or the application exits."""
    if scope_folder := _scope_folder.get():
        return f"{scope_folder}/{uuid.uuid4().hex}"
    folder = new_folder_path(spark, "step")
    Location(spark, folder).delete_on_exit()
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `rows` once by writing it to a scratch path, and return the written copy."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession), compression)


def run_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, materializing the result of each.

    Once a step's result is written, its shuffle files, its intermediate tables and the previous
    result are deleted. At most two results are stored at a time, regardless of the number of steps.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = new_scratch_path(spark)
        with scratch_scope(spark):
            result_df = step(rows)
            with freeing_shuffles(spark):
                rows = _write_and_reload(result_df, folder)
        if previous_folder:
            Location(spark, previous_folder).delete()
        previous_folder = folder
    return rows


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observed_df, observation = _observe(rows, metric_exprs)
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return materialized_df, metrics["row_count"]


def checkpoint_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize_with_metrics`, but use a Spark checkpoint instead of Parquet.

    A checkpoint is faster to write and read, but gives the optimizer no size statistics. It suits
    loop state, which is read once in full and never broadcast.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    observed_df, observation = _observe(rows, metric_exprs)
    return observed_df.checkpoint(), observation.get


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and delete its shuffle files as soon as the write finishes."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the `with` block as soon as the query finishes.

    By default Spark keeps them until the next garbage collection, which can be 30 minutes away. The
    cleanup setting is session-wide, so it also applies to queries that finish on other threads
    while the block runs. This does not affect their results.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_reload(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _observe(
    rows: DataFrame, metric_exprs: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, *alias_columns(metric_exprs)), observation


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a process-wide temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="scorebook-", ignore_cleanup_errors=True)
