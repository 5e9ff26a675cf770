"""Collect per-stage I/O, shuffle and memory metrics from the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass(frozen=True)
class StageMetrics:
    shuffled_rows: int
    written_rows: int
    memory: int
    shuffled_bytes: int
    read_rows: int


@contextmanager
def stage_costs(spark) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics of the stages run in the `with` block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, skipped stages are quickly evicted from the status store.
    for stage_id in filter(tracker.getStageInfo, sorted(stage_ids)):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts = stage.shuffleWriteRecords(), stage.outputRecords()
        byte_counts = stage.peakExecutionMemory(), stage.shuffleWriteBytes()
        stages.append(StageMetrics(*row_counts, *byte_counts, stage.inputRecords()))


def last_shuffle_row_counts(stages: list[StageMetrics], count: int) -> list[int]:
    """Return the row counts of the last `count` shuffles, to measure a loop without its setup."""
    return [stage.shuffled_rows for stage in stages if stage.shuffled_rows][-count:]
