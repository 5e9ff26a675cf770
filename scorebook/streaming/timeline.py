"""Streaming window and session aggregates over the initial reports in a `ball_feed` stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.values import alias_columns, sum_columns
from scorebook.operators.scratch import materialize
from scorebook.streaming.live import flatten_messages
from scorebook.streaming.sink import KeyedTable, commit_deduplicated_batches
from scorebook.warehouse.store import Draft, TableStore

WINDOWS = KeyedTable("scoring_windows", ("match_ref", "window_start"))
SESSIONS = KeyedTable("play_sessions", ("match_ref",))


def track_scoring_windows(
    feed: DataFrame,
    store: TableStore,
    window_minutes: int = 30,
    slide_minutes: int = 10,
    late_after_minutes: int = 10,
) -> DataStreamWriter:
    """Maintain `WINDOWS`: balls, runs and wickets per match in sliding windows of `bowled_at`.

    A report sent more than `late_after_minutes` after its ball counts only in `late_reports`.
    Unlike a watermark, this check depends only on the message and not on arrival order.
    """
    deadline = F.col("bowled_at") + F.make_dt_interval(mins=F.lit(late_after_minutes))
    is_late = F.col("sent_at") > deadline
    window = F.window(
        "bowled_at", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )
    aggregates = {
        "balls": F.count_if(~is_late),
        "runs": F.sum(F.when(is_late, 0).otherwise(F.col("runs_total"))),
        "wickets": F.sum(F.when(is_late, 0).otherwise(F.col("wicket"))),
        "late_reports": F.count_if(is_late),
    }

    def upsert_batch(txn: Draft, batch: DataFrame) -> None:
        updates = batch.groupBy("match_ref", window).agg(*alias_columns(aggregates))
        updates = updates.select(
            "match_ref", F.col("window.start").alias("window_start"), *aggregates
        )
        if WINDOWS.name in txn.names:
            updates = materialize(updates)
            combined = updates.unionByName(
                WINDOWS.read(txn, updates.select(*WINDOWS.key))
            )
            updates = combined.groupBy(*WINDOWS.key).agg(*sum_columns(*aggregates))
        WINDOWS.upsert(txn, updates)

    return commit_deduplicated_batches(
        _get_initial_reports(feed), "message_id", store, upsert_batch
    )


def track_play_sessions(
    feed: DataFrame, store: TableStore, break_minutes: int = 10
) -> DataStreamWriter:
    """Maintain `SESSIONS`: periods of a match with at most `break_minutes` between balls.

    Spark's built-in session windows cannot be updated in a stream, only emitted once a watermark
    has closed them. Each batch is therefore merged with the stored sessions of its matches, and a
    late report can merge two existing sessions.
    """

    def upsert_batch(txn: Draft, batch: DataFrame) -> None:
        # Balls in the same `break_minutes` window always share a session. Pre-aggregating them
        # bounds a match's row count by its duration, regardless of its message count.
        buckets = batch.groupBy(
            "match_ref", F.window("bowled_at", f"{break_minutes} minutes")
        )
        intervals = buckets.agg(
            F.min("bowled_at").alias("first_ball_at"),
            F.max("bowled_at").alias("last_ball_at"),
            F.count("*").alias("balls"),
            F.sum("runs_total").alias("runs"),
        )
        intervals = materialize(intervals.drop("window"))
        if SESSIONS.name in txn.names:
            intervals = SESSIONS.read(txn, intervals.select("match_ref")).unionByName(
                intervals
            )
        SESSIONS.upsert(txn, _merge_intervals(intervals, break_minutes))

    return commit_deduplicated_batches(
        _get_initial_reports(feed), "message_id", store, upsert_batch
    )


def _get_initial_reports(feed: DataFrame) -> DataFrame:
    is_eligible = (
        (F.col("revision") == 0) & ~F.col("withdrawn") & F.col("bowled_at").isNotNull()
    )
    reports = flatten_messages(feed.where(is_eligible))
    return reports.select(
        "message_id", "match_ref", "bowled_at", "sent_at", "runs_total", "wicket"
    )


def _merge_intervals(intervals: DataFrame, break_minutes: int) -> DataFrame:
    match_window = Window.partitionBy("match_ref").orderBy(
        "first_ball_at", "last_ball_at"
    )
    previous_end = F.max("last_ball_at").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_ball_at") > previous_end + F.make_dt_interval(
        mins=F.lit(break_minutes)
    )
    sessionized = intervals.withColumn("resumes", is_new_session)
    sessionized = sessionized.withColumn(
        "session", F.count_if("resumes").over(match_window)
    )
    sessions = sessionized.groupBy("match_ref", "session").agg(
        F.min("first_ball_at").alias("first_ball_at"),
        F.max("last_ball_at").alias("last_ball_at"),
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
    )
    return sessions.drop("session")
