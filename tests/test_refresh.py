"""Tests for archive scanning and full refreshes of the warehouse tables."""

import hashlib
import json

import pytest

from scorebook.plans import documents, loads
from scorebook.schemas import STORED_TABLES
from scorebook.statements import statement
from tests.support.brute_force import Load, archive_documents, read_archive_members
from tests.support.invented import make_zip
from tests.support.tables import (
    assert_same_rows,
    assert_stored_tables_match,
    group_rows,
    run_duckdb,
    write_tables,
)


def total(rows, column):
    return sum(row[column] for row in rows)


def test_scan_lists_members_in_load_order(spark, data_dir):
    members = [
        m for entries in read_archive_members(data_dir).values() for m in entries or []
    ]
    for doc_seq, member in enumerate(members, 1):
        content = member["content"]
        member.update(doc_seq=doc_seq, byte_count=None, digest=None)
        if content is not None:
            member.update(
                byte_count=len(content), digest=hashlib.sha256(content).hexdigest()
            )
    assert_same_rows(documents.archive_scan(spark, data_dir), members)


def test_refresh(spark, data_dir, store):
    archives = read_archive_members(data_dir)
    load = Load().add(archive_documents(archives))
    summary_df = loads.warehouse_refresh(spark, data_dir, store.folder)
    assert_stored_tables_match(store.latest(), load)

    rows_by_match = {
        name: group_rows(load.table(name), "match_id") for name in STORED_TABLES
    }
    for match in load.match_info:
        balls = rows_by_match["deliveries"][match["id"]]
        match.update(
            new_players=len(rows_by_match["players"][match["id"]]),
            innings_count=len(rows_by_match["innings"][match["id"]]),
            balls=len(balls),
            first_ball_id=balls[0]["id"] if balls else None,
            runs=total(balls, "runs_total"),
            wickets=total(balls, "wicket"),
            unresolved_batters=sum(ball["batter_id"] is None for ball in balls),
        )
    assert_same_rows(summary_df, load.match_info)


def test_strict_refresh_loads_only_fully_valid_archives(spark, data_dir, store):
    archives = read_archive_members(data_dir)
    first_invalid = {
        archive_id: next(
            (m["member"] for m in members or [] if m["document"] is None), None
        )
        for archive_id, members in archives.items()
    }
    load = Load().add(
        archive_documents({a: m for a, m in archives.items() if not first_invalid[a]})
    )
    summary_df = loads.warehouse_refresh_strict(spark, data_dir, store.folder)
    assert_stored_tables_match(store.latest(), load)

    rows_by_archive = [
        group_rows(load.table(t), "archive_id")
        for t in ("match_info", "innings", "deliveries")
    ]
    expected = []
    for archive_id, members in archives.items():
        status = (
            "unreadable"
            if members is None
            else "refused" if first_invalid[archive_id] else "loaded"
        )
        counts = [len(rows[archive_id]) for rows in rows_by_archive]
        first_match_id = min(
            (match["id"] for match in rows_by_archive[0][archive_id]), default=None
        )
        expected.append(
            (archive_id, status, first_invalid[archive_id], *counts, first_match_id)
        )
    assert_same_rows(summary_df, expected)


def test_strict_refresh_reports_status_for_every_archive(spark, store, tmp_path):
    (tmp_path / "_2019").mkdir()
    for name in ("a.zip", "_b.zip", "_2019/.c.zip"):
        (tmp_path / name).write_bytes(make_zip([("m.json", "{}")]))
    (tmp_path / "empty.zip").touch()
    summary_df = loads.warehouse_refresh_strict(spark, str(tmp_path), store.folder)
    expected = [(1, "loaded"), (2, "loaded"), (3, "loaded"), (4, "unreadable")]
    assert_same_rows(summary_df.select("archive_id", "status"), expected)


def test_end_to_end_pipeline_builds_reports_from_loaded_data(
    spark, small_dir, store, tmp_path
):
    load = Load().add(archive_documents(read_archive_members(small_dir)))
    loaded_dir = write_tables(
        tmp_path / "loaded", **{name: load.table(name) for name in STORED_TABLES}
    )

    def run_report(name):
        rows = run_duckdb(loaded_dir, statement("reports", name)).to_pylist()
        return [tuple(row.values()) for row in rows]

    expected = [
        *(
            ("vs_bowler", "", row[0], row[-1])
            for row in run_report("strike_rates_vs_bowler")
        ),
        *(("top_strike_rate", "", *row) for row in run_report("top_strike_rates")),
        *(("best_team", *row) for row in run_report("top_team_by_gender")),
    ]
    assert_same_rows(loads.archive_to_reports(spark, small_dir, store.folder), expected)
    assert {row[0] for row in expected} == {"vs_bowler", "top_strike_rate", "best_team"}
    assert {row[0] for row in expected} < set(store.latest().names)
