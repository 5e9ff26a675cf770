"""Tests for streaming jobs under out-of-order arrival, restarts and replayed batches."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scorebook.plans import streams
from scorebook.sources.filesystem import Location
from scorebook.sources.tables import TableFolder
from scorebook.statements import statement
from scorebook.streaming import corrections, files, live, matchups, sink, timeline
from scorebook.streaming.replay import _write_batches, replay
from tests.support.brute_force import Load, read_file_documents
from tests.support.costs import stage_costs
from tests.support.invented import ball_row
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    read_table,
    run_duckdb,
    collect_tuples,
    write_tables,
)


def read_with_shuffled_arrival(spark, folder, table):
    """Use row index as arrival order; edge-case tables are shuffled, so duplicates span batches."""
    df = TableFolder(spark, folder).read(table)
    return df.withColumn("arrival", F.col("_metadata.row_index"))


@pytest.mark.parametrize(
    "name, job, table",
    [
        ("live_scores", live.track_scores, live.SCORES),
        ("scoring_windows", timeline.track_scoring_windows, timeline.WINDOWS),
        ("play_sessions", timeline.track_play_sessions, timeline.SESSIONS),
        (
            "correction_pairs",
            corrections.track_corrections,
            corrections.CORRECTION_PAIRS,
        ),
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, awkward_dir, store, name, job, table
):
    feed_df = read_with_shuffled_arrival(spark, awkward_dir, "ball_feed")
    version = replay(feed_df, "arrival", job, store, batches=4)
    assert version.notes[sink.LAST_BATCH_KEY] == 3
    expected = run_duckdb(awkward_dir, statement("streaming", name)).to_pylist()
    assert_same_rows(table.read(version), expected)


def expected_ingested_innings(folder):
    load = Load().add(read_file_documents(folder))
    known_names = {player["name"] for player in read_table(folder, "players")}
    balls_by_innings = group_rows(load.deliveries, "inning_id")
    for innings in load.innings:
        balls = balls_by_innings[innings["id"]]
        innings.update(
            balls=len(balls),
            runs=sum(ball["runs_total"] for ball in balls),
            wickets=sum(ball["wicket"] for ball in balls),
            unresolved_batters=sum(
                ball["names"]["batter"] not in known_names for ball in balls
            ),
        )
    return load.innings


def expected_win_records(folder):
    sorted_files = sorted(
        read_file_documents(folder), key=lambda f: (f["modified_at"], f["file_id"])
    )
    load = Load().add(list({file["path"]: file for file in sorted_files}.values()))
    wins = Counter(
        (match["season"], match["gender"], match["winner"]) for match in load.match_info
    )
    records = []
    for key, innings in group_rows(load.innings, "season", "gender", "team").items():
        match_count = len(group_rows(innings, "match_id"))
        if wins[key]:
            records.append(
                (
                    *key,
                    wins[key],
                    match_count,
                    int(10_000 * wins[key] / match_count + 0.5) / 100,
                )
            )
    return records


def test_ingest(spark, small_dir):
    assert_same_rows(
        streams.stream_match_ingest(spark, small_dir),
        expected_ingested_innings(small_dir),
    )


def test_ingest_processes_each_file_once_in_any_order(spark, awkward_dir, store):
    job = partial(files.ingest_matches, players=TableFolder(spark, awkward_dir).players)
    version = replay(
        read_with_shuffled_arrival(spark, awkward_dir, "match_files"),
        "arrival",
        job,
        store,
    )
    assert_same_rows(
        files.ingested_innings(version), expected_ingested_innings(awkward_dir)
    )
    rejection_counts = dict(
        collect_tuples(version.read("rejected_files").groupBy("status").count())
    )
    assert rejection_counts == {
        "empty": 2,
        "malformed": 3,
        "not_object": 1,
        "mistyped": 1,
    }


def test_win_records(spark, small_dir):
    assert_same_rows(
        streams.stream_team_win_records(spark, small_dir),
        expected_win_records(small_dir),
    )


def test_newer_file_versions_retract_results_in_any_order(spark, awkward_dir, store):
    files_df = read_with_shuffled_arrival(spark, awkward_dir, "match_files")
    version = replay(files_df, "arrival", files.track_win_records, store, batches=4)
    assert_same_rows(
        files.current_win_records(version), expected_win_records(awkward_dir)
    )


@pytest.mark.parametrize("committed", [False, True])
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    spark, awkward_dir, store, monkeypatch, committed
):
    original_publish = Location.publish_text

    def fail_in_second_batch(location, text):
        is_second_batch = f'"{sink.LAST_BATCH_KEY}": 1' in text
        if committed or not is_second_batch:
            original_publish(location, text)
        if is_second_batch:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "publish_text", fail_in_second_batch)
        streams.stream_matchup_totals(spark, awkward_dir, store.folder)

    expected = run_duckdb(
        awkward_dir, statement("streaming", "matchup_totals")
    ).to_pylist()
    assert_same_rows(
        streams.stream_matchup_totals(spark, awkward_dir, store.folder), expected
    )
    assert len(store.latest().parts(matchups.MATCHUPS.name)) == 3
    assert len(list(Path(store.folder, "_progress", "commits").glob("[0-9]*"))) == 3


def test_subsequent_replay_processes_only_new_rows(spark, store, tmp_path):
    for count in (2, 4, 4):
        balls = [ball_row(n, "a", "b") for n in range(count)]
        folder = write_tables(tmp_path / "in", deliveries=balls)
        totals_df = streams.stream_matchup_totals(spark, folder, store.folder)
        expected = run_duckdb(
            folder, statement("streaming", "matchup_totals")
        ).to_pylist()
        assert_same_rows(totals_df, expected)


def test_stored_messages_are_compacted(spark, awkward_dir, store, monkeypatch):
    monkeypatch.setattr(sink, "MAX_CHANGE_SETS", 2)
    pairs_df = streams.stream_correction_pairs(spark, awkward_dir, store.folder)
    expected = run_duckdb(
        awkward_dir, statement("streaming", "correction_pairs")
    ).to_pylist()
    assert_same_rows(pairs_df, expected)
    assert len(store.latest().parts("messages")) == 2


def test_rows_are_deduplicated_before_shuffle_and_applied_once(
    spark, store, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sink, "MAX_CHANGE_SETS", 2)
    # A third of the rows share one hot key; the other keys are duplicated in later batches.
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 3_000).alias("key")
    df = spark.range(9_000).select(F.col("id").alias("arrival"), key)
    plans = []

    def apply_batch(txn, batch_df):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        txn.append(applied=batch_df.select("key"))

    def job(stream, store):
        return sink.commit_deduplicated_batches(stream, "key", store, apply_batch)

    version = replay(df, "arrival", job, store, batches=4)
    assert_same_rows(
        version.read("applied"), [(-1,), *((n,) for n in range(3_000) if n % 3)]
    )
    assert len(plans) == 4 and all("partial_first" in plan for plan in plans)
    assert len(version.parts(sink.SEEN_IDS_TABLE)) == 2
    assert not Path(store.folder, "_progress", "state").exists()


def test_late_arriving_key_does_not_widen_scan_range(spark, store):
    df = store.publish(t=spark.range(10_000)).read("t")
    filtered_df = sink.filter_by_keys(
        df, spark.createDataFrame([(5,), (9_990,), (9_999,)], ["id"])
    )
    assert_same_rows(filtered_df, [(5,), (9_990,), (9_999,)])
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert "<= 5)" in plan and ">= 9990)" in plan


def test_keyed_table_compaction_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr(sink, "MAX_CHANGE_SETS", 2)
    table = sink.KeyedTable("t", ("k",))
    for changes in (
        [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        [(2, None)],
        [(3, "e")],
        [(4, "f")],
    ):
        with store.commit() as txn:
            changes_df = spark.createDataFrame(changes, "k INT, v STRING")
            table.upsert(txn, changes_df, delete_if=F.col("v").isNull())
    assert_same_rows(
        table.read(store.latest()), [(1, "a"), (1, "b"), (3, "e"), (4, "f")]
    )
    assert len(store.latest().parts("t")) == 2


def test_write_batches_splits_rows_without_buffering_in_memory(spark, tmp_path):
    df = spark.range(10).selectExpr("nullif(id, 9) AS arrival")
    with stage_costs(spark) as stages:
        _write_batches(df, "arrival", 3, str(tmp_path / "batches"))
    assert {stage.memory for stage in stages if stage.written_rows} == {0}
    folders = sorted((tmp_path / "batches").glob("batch=*"))
    expected_batches = [
        [(None,)],
        [(0,), (1,), (2,)],
        [(3,), (4,), (5,)],
        [(6,), (7,), (8,)],
    ]
    for folder, expected in zip(folders, expected_batches, strict=True):
        assert_same_rows(spark.read.parquet(str(folder)), expected)
