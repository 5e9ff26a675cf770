"""Match corrections to the original reports that they amend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize
from scorebook.streaming.live import BALL_KEY, flatten_messages
from scorebook.streaming.sink import (
    KeyedTable,
    commit_deduplicated_batches,
    compact_if_due,
    filter_by_keys,
)
from scorebook.warehouse.store import Draft, TableStore

CORRECTION_PAIRS = KeyedTable("correction_pairs", ("correction_id",))

MICROS_PER_SECOND = 1_000_000


def track_corrections(
    feed: DataFrame, store: TableStore, within_minutes: int = 60
) -> DataStreamWriter:
    """Maintain `CORRECTION_PAIRS`, matching each correction to its ball's original reports.

    A report matches if it was sent within `within_minutes` of the correction. A stream-stream outer
    join would require a watermark and drop late data. Instead, messages are persisted and a ball's
    corrections are matched again whenever a new message for that ball arrives.
    """
    messages = flatten_messages(feed).select(
        *BALL_KEY,
        "message_id",
        "revision",
        "withdrawn",
        F.unix_micros("sent_at").alias("sent"),
        F.when(F.col("withdrawn"), 0).otherwise(F.col("runs_total")).alias("runs"),
    )

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        compact_if_due(txn, "messages", [*BALL_KEY, "message_id"])
        new_messages = txn.append(messages=batch)["messages"]
        ball_messages = filter_by_keys(
            txn.read("messages"), new_messages.select(*BALL_KEY)
        )
        corrected_keys = (
            ball_messages.where(F.col("revision") > 0).select(*BALL_KEY).distinct()
        )
        ball_messages = materialize(
            ball_messages.join(corrected_keys, list(BALL_KEY), "left_semi")
        )
        CORRECTION_PAIRS.upsert(
            txn,
            _match_corrections_to_reports(
                ball_messages, within_minutes * 60 * MICROS_PER_SECOND
            ),
        )

    return commit_deduplicated_batches(messages, "message_id", store, process_batch)


def _match_corrections_to_reports(
    messages: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Count each correction's matching reports and find the latest, without enumerating pairs.

    Time is split into buckets of width `tolerance_micros`, so a correction's window covers the end
    of the previous bucket, all of its own and the start of the next. Forward and backward running
    aggregates over each bucket's reports give the results for all three ranges.
    """
    sent = F.col("sent")
    bucket = F.call_function(
        "div", sent - F.pmod(sent, F.lit(tolerance_micros)), F.lit(tolerance_micros)
    )

    def build_event(bucket_offset: int, direction: int, timestamp: Column) -> Column:
        sweep_key = F.array(bucket + bucket_offset, F.lit(direction))
        return F.struct(sweep_key.alias("sweep"), (timestamp * direction).alias("at"))

    is_report = F.col("revision") == 0
    report_events = F.array(build_event(0, 1, sent), build_event(0, -1, sent))
    window_start = sent - tolerance_micros
    window_end = sent + tolerance_micros
    correction_events = F.array(
        build_event(-1, -1, window_start),
        build_event(0, 1, window_end),
        build_event(1, 1, window_end),
    )
    event_array = F.when(is_report, report_events).when(
        F.col("revision") > 0, correction_events
    )
    events = messages.select("*", F.inline(event_array))
    # Reports sort first on equal timestamps, which makes both window bounds inclusive.
    running_aggregates = (
        order_groups(events, [*BALL_KEY, "sweep"], ["at", "revision", "message_id"])
        .running_sum(reports=is_report)
        .running_max(report=F.when(is_report, F.struct("message_id", "sent", "runs")))
    )
    bucket_results = running_aggregates.rows.where(~is_report)
    corrections = bucket_results.groupBy(
        "message_id", "match_ref", "withdrawn", "sent", "runs"
    ).agg(F.sum("reports").alias("reports"), F.max("report").alias("report"))
    return corrections.select(
        F.col("message_id").alias("correction_id"),
        "match_ref",
        "withdrawn",
        "reports",
        F.col("report.message_id").alias("report_id"),
        ((sent - F.col("report.sent")) / MICROS_PER_SECOND).alias("delay_seconds"),
        F.try_subtract("runs", "report.runs").alias("runs_change"),
    )
