"""Replay historical rows through a streaming job to backfill its tables or test recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scorebook.operators.scratch import materialize_with_count
from scorebook.sources.filesystem import Location
from scorebook.warehouse.store import TableStore, Version

StreamingJob = Callable[[DataFrame, TableStore], DataStreamWriter]

REPLAY_BATCHES_FOLDER = "recording"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` or any of its subfolders."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    arrival_col: str,
    job: StreamingJob,
    store: TableStore,
    batches: int = 3,
) -> Version:
    """Feed `df` unchanged to a job, split by `arrival_col` into batches of similar size.

    The job stops after each batch and restarts from its checkpoint for the next. An interrupted
    replay first resumes with its pending batches. After that, and on every later call, rows that
    the job has not yet received are replayed in the same way.
    """
    spark = store.spark
    input_dir = f"{store.folder}/inbox"
    Location(spark, input_dir).make_folder()
    writer = job(read_parquet_stream(spark, input_dir, df.schema), store)

    def run_pending_batches(relative_path: str) -> None:
        pending_dir = f"{store.folder}/{relative_path}"
        for name in Location(spark, pending_dir).names():
            destination = Location(
                spark, f"{input_dir}/{relative_path.rpartition('/')[2]}-{name}"
            )
            Location(spark, f"{pending_dir}/{name}").move_to(destination)
            run_available_now(writer)

    if previous_path := store.latest().notes.get(REPLAY_BATCHES_FOLDER):
        run_available_now(writer)
        run_pending_batches(previous_path)
        processed_df = spark.read.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        df, new_row_count = materialize_with_count(df.exceptAll(processed_df))
        if not new_row_count:
            return store.latest()

    with store.commit() as txn:
        txn.notes[REPLAY_BATCHES_FOLDER] = txn.new_part(REPLAY_BATCHES_FOLDER)
        _write_batches(
            df,
            arrival_col,
            batches,
            f"{store.folder}/{txn.notes[REPLAY_BATCHES_FOLDER]}",
        )
    run_pending_batches(txn.notes[REPLAY_BATCHES_FOLDER])
    return store.latest()


def _write_batches(df: DataFrame, arrival_col: str, batches: int, folder: str) -> None:
    arrival_time = F.col(arrival_col).cast("double")
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = df.agg(F.percentile_approx(arrival_time, quantiles, 100)).first()[0]
    if upper_bounds is None:
        # Even an empty file triggers a batch, so the job still creates its tables.
        df.write.parquet(folder)
        return
    # Rows with a null arrival time are replayed first.
    batch_index = F.coalesce(
        sum((arrival_time > bound).cast("int") for bound in upper_bounds), F.lit(-1)
    )
    # Avoid a partitioned write, which would make every task buffer and sort all of its input rows.
    for (index,) in df.select(batch_index).distinct().collect():
        df.where(batch_index == index).write.parquet(f"{folder}/batch={index:06d}")
