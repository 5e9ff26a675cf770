"""Tests for on-disk storage: file cleanup, compaction and data skipping."""

import math
import shutil
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorebook.plans import loads
from scorebook.reports.careers import match_log
from scorebook.reports.matchups import strike_rates_against
from scorebook.schemas import PLAYER_ROLES, STORED_TABLES
from scorebook.sources.tables import TableFolder
from scorebook.warehouse import skipping, upsert
from scorebook.warehouse.append import append_files
from scorebook.warehouse.compaction import SORT_KEYS, compact, compaction_report
from tests.support.brute_force import Load, read_file_documents
from tests.support.costs import stage_costs
from tests.support.invented import ball_row
from tests.support.plans import count_scanned_rows
from tests.support.tables import (
    assert_same_rows,
    assert_stored_tables_match,
    collect_dicts,
    collect_tuples,
    write_tables,
)

NUM_BALLS = 60_000


def count_rows_on_disk(store, table):
    return sum(
        pq.read_metadata(f).num_rows
        for f in Path(store.folder, table).rglob("*.parquet")
    )


def simulate_crash_during_load(store, **tables):
    with pytest.raises(SystemExit), store.commit() as txn:
        txn.append(**tables)
        raise SystemExit


def add_untracked_files(store):
    """Create files the store does not track, one in a directory named like a table part."""
    files = [
        Path(store.folder, "t", name, "notes")
        for name in ("0000000001-0123456789ab", "mine")
    ]
    for file in files:
        file.parent.mkdir()
        file.write_text("keep")
    return files


def test_upsert_rewrites_table_instead_of_exceeding_max_retired_files(
    spark, awkward_dir, store, monkeypatch
):
    expected = collect_dicts(loads.match_upsert(spark, awkward_dir))
    monkeypatch.setattr(upsert, "MAX_RETIRED_FILES", 0)
    assert_same_rows(loads.match_upsert(spark, awkward_dir, store.folder), expected)
    assert not any(store.latest().retired_files(table) for table in STORED_TABLES)


def test_compaction_preserves_rows_and_range_partitions_files(spark, data_dir, store):
    load = Load.onto(data_dir)
    max_file_rows = len(load.deliveries) // 25
    report_df = loads.warehouse_compact(
        spark, data_dir, store.folder, file_rows=max_file_rows
    )
    assert_stored_tables_match(store.latest(), load)
    for row in collect_dicts(report_df):
        table = row.pop("table_name")
        [part] = store.latest().parts(table)
        files = [
            pq.read_table(file) for file in Path(store.folder, part).glob("*.parquet")
        ]
        files = [file[SORT_KEYS[table]].to_pylist() for file in files if len(file)]
        key_sets = [set(file) - {None} for file in files]
        key_ranges = sorted((min(keys), max(keys)) for keys in key_sets if keys)
        assert all(high <= low for (_, high), (low, _) in pairwise(key_ranges))
        assert len(files) < 2 * math.ceil(len(load.table(table)) / max_file_rows)
        assert row.pop("files_before") > 1 and row["largest_file"] <= max_file_rows
        assert row == {
            "files_after": len(files),
            "row_count": len(load.table(table)),
            "null_keys": sum(file.count(None) for file in files),
            "distinct_keys": len(set().union(*key_sets)),
            "largest_file": max(map(len, files)),
            "key_files": sum(map(len, key_sets)),
        }


def test_compaction_and_report_scan_tables_at_most_four_times(spark, tiny_dir, store):
    store.start_from(TableFolder(spark, tiny_dir), instalments=2)
    with stage_costs(spark) as stages:
        report = collect_dicts(
            loads.warehouse_compact(spark, tiny_dir, store.folder, file_rows=1_000)
        )
    # One scan each to size the tables, sample range bounds, rewrite, and measure the new files.
    assert sum(stage.read_rows for stage in stages) <= 4 * sum(
        r["row_count"] for r in report
    )


def test_compaction_reports_null_keys_duplicates_and_empty_tables(
    spark, tmp_path, store
):
    bowlers = [(1, "a"), (1, "a"), (2, "a"), (3, ""), (4, None), (None, None)]
    folder = write_tables(
        tmp_path / "tables",
        players=[{"name": None, "registry": "a"}],
        innings=[{"id": 1, "match_id": 7}] * 2,
        deliveries=[
            ball_row(0, None, bowler) | {"id": ball_id} for ball_id, bowler in bowlers
        ],
    )
    tables = TableFolder(spark, folder)
    store.start_from(tables)
    with store.commit() as txn:
        txn.append(innings=tables.innings, deliveries=tables.deliveries.limit(0))
    uncompacted_version = store.latest()
    expected = [
        ("players", 1, 1, 1, 1, 0, 1, 0),
        ("match_info", 0, 0, 0, 0, 0, 0, 0),
        ("innings", 2, 1, 4, 0, 1, 4, 1),
        ("deliveries", 1, 1, 6, 2, 2, 6, 2),
    ]
    assert (
        collect_tuples(loads.warehouse_compact(spark, folder, store.folder)) == expected
    )
    assert (
        collect_tuples(compaction_report(uncompacted_version, store.latest()))
        == expected
    )


def test_append_after_compaction(spark, awkward_dir, store):
    tables = TableFolder(spark, awkward_dir)
    store.start_from(tables)
    append_files(store, tables.match_files.where("file_id < 20000"))
    compact(store)
    append_files(store, tables.match_files)
    assert_stored_tables_match(
        store.latest(), Load.onto(awkward_dir).add(read_file_documents(awkward_dir))
    )


@pytest.fixture
def many_row_groups(spark, store, configure, monkeypatch):
    """Synthetic balls for 600 players, in row groups whose dictionaries overflow as at scale."""
    monkeypatch.setattr(skipping, "ROW_GROUP_BYTES", 20_000)
    monkeypatch.setattr(skipping, "PLAYERS_PER_ROW_GROUP", 1_000)
    configure({"parquet.dictionary.page.size": 64, "parquet.page.size": 1_024})
    player_id = F.md5(F.floor(F.col("id") / 100).cast("string"))
    columns = {
        name: F.lit(1).cast(dtype)
        for name, dtype in STORED_TABLES["deliveries"].items()
    }
    columns |= dict.fromkeys(PLAYER_ROLES.values(), player_id) | {"id": F.col("id")}
    balls_df = spark.range(0, NUM_BALLS, numPartitions=1).withColumns(columns)
    player_name = F.concat(F.lit("Player "), F.floor(F.col("id") / 100)).alias("name")
    players_df = balls_df.select(player_name, player_id.alias("registry")).distinct()
    return store.publish(deliveries=balls_df, players=players_df)


@pytest.mark.parametrize("report", [strike_rates_against, match_log])
def test_bloom_filters_skip_row_groups_without_the_player(
    many_row_groups, configure, report
):
    def measure_scanned_rows():
        result_df = report(
            many_row_groups.players, many_row_groups.deliveries, "Player 7"
        )
        assert len(result_df.collect()) == 1
        return count_scanned_rows(result_df, "bowler_id")

    assert 100 <= measure_scanned_rows() < NUM_BALLS / 10
    configure(
        {
            "parquet.filter.bloom.enabled": False,
            "parquet.filter.columnindex.enabled": False,
        }
    )
    assert measure_scanned_rows() > NUM_BALLS / 2
    configure({"parquet.filter.bloom.enabled": True})
    assert measure_scanned_rows() < NUM_BALLS / 10
