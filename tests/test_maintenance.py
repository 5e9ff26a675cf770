"""Tests for jobs that modify warehouse tables or derive new tables from them."""

import json
from collections import Counter
from pathlib import Path

import pytest

from scorebook.plans import loads
from scorebook.schemas import PLAYER_ROLES, STORED_TABLES, get_column_names
from scorebook.sources.tables import TableFolder
from scorebook.warehouse import seasons
from scorebook.warehouse.append import append_files, merge_players
from scorebook.warehouse.export import export_tables
from scorebook.warehouse.sample import draw_stratified_sample
from scorebook.warehouse.upsert import upsert_matches
from tests.support.brute_force import (
    Load,
    parse_document,
    read_file_documents,
    extract_match_info,
    extract_people,
)
from tests.support.costs import stage_costs
from tests.support.invented import ball_row, message_row
from tests.support.tables import (
    assert_same_rows,
    assert_stored_tables_match,
    group_rows,
    collect_dicts,
    collect_tuples,
    write_tables,
)


def test_append_continues_id_sequence_and_is_idempotent(spark, data_dir, store):
    load = Load.onto(data_dir).add(read_file_documents(data_dir))
    added_df = loads.warehouse_append(spark, data_dir, store.folder)
    assert_same_rows(added_df, [ball for ball in load.deliveries if "file_id" in ball])
    snapshot = store.latest()
    assert_stored_tables_match(snapshot, load)
    assert snapshot.read("rejected_files").count() > 0

    loads.warehouse_append(spark, data_dir, store.folder)
    assert store.latest().number == snapshot.number


def test_incremental_append_with_existing_orphan_delivery(spark, store, tmp_path):
    stored_dir = write_tables(
        tmp_path / "stored", deliveries=[ball_row(7, None, None, match_id=1)]
    )
    store.start_from(TableFolder(spark, stored_dir))
    (inbox_dir := tmp_path / "inbox").mkdir()
    for name, runs in [("m.json", 1), ("a.json", 2), ("m.json", 3)]:
        innings = {"overs": [{"deliveries": [{"runs": {"total": runs}}]}]}
        (inbox_dir / name).write_text(json.dumps({"innings": [innings]}))
        added_df = loads.warehouse_append(spark, str(inbox_dir), store.folder)
    expected = [(8, 1, 1), (9, 2, 2), (10, 3, 3)]
    assert_same_rows(added_df.select("id", "match_id", "runs_total"), expected)
    assert added_df.select("file_id").distinct().count() == 3


def test_repair_reports_and_applies_expected_changes(spark, store, tmp_path):
    matches = [
        (1, " reds ", "Oval,\r\n Leeds", "Leeds"),
        (2, "REDS", "Oval", None),
        (3, "Reds", "Park, York, York", "York"),
        (4, "", ", York", "York"),
        (5, None, "Park, York", "Hull"),
        (6, "Blues", "Park, York", ""),
    ]
    teams = [(1, "Reds"), (1, "Reds"), (2, "Reds"), (2, "reds"), (3, "Reds"), (4, " ")]
    runs = [(None, 5), (3, None), (None, 0), (None, None), (2**31 - 1, None), (1, 9)]
    folder = write_tables(
        tmp_path / "in",
        match_info=[
            dict(zip(["id", "winner", "venue", "city"], match)) for match in matches
        ],
        innings=[
            {"id": n, "match_id": m, "team": team} for n, (m, team) in enumerate(teams)
        ],
        deliveries=[
            ball_row(n, None, None, runs_batter=batter, runs_total=total, runs_extra=1)
            for n, (batter, total) in enumerate(runs)
        ],
    )
    changes = [
        ("match_info", 1, "winner", " reds ", "Reds"),
        ("match_info", 1, "venue", "Oval,\r\n Leeds", "Oval"),
        ("match_info", 2, "city", None, "Leeds"),
        ("match_info", 3, "venue", "Park, York, York", "Park, York"),
        ("deliveries", 0, "runs_batter", None, "4"),
        ("deliveries", 1, "runs_total", None, "4"),
    ]
    assert_same_rows(loads.warehouse_repair(spark, folder, store.folder), changes)
    expected = Load.onto(folder)
    for table, row_id, column, _, value in changes:
        [row] = group_rows(expected.table(table), "id")[row_id]
        row[column] = int(value) if table == "deliveries" else value
    for table in ("match_info", "deliveries"):
        assert_same_rows(store.latest().read(table), expected.table(table))


def test_feed_load_matches_document_load_and_is_idempotent(spark, tmp_path, store):
    caught = {
        "kind": "caught",
        "player_out": "Ash",
        "fielders": [{"name": "Elm"}, {"name": "Ash"}],
    }
    first_ball = {
        "batter": "Ash",
        "bowler": "Nobody",
        "runs": {"total": 3},
        "extras": {"byes": 2},
    }
    second_ball = {"non_striker": "Elm", "wickets": [caught, {"kind": "run out"}]}
    feed = [
        message_row(1, team="Reds", runs={"total": 9}),
        *[message_row(2, revision=1, team="Reds", **first_ball)] * 2,
        message_row(3, ball=2, team="Blues", **second_ball),
        message_row(4, ball=3, team="Reds"),
        message_row(5, ball=3, team="Reds", withdrawn=True),
        message_row(6, match_ref=2, bowled_at=None, wickets=[{}]),
    ]
    folder = write_tables(
        tmp_path / "in",
        ball_feed=feed,
        players=[{"name": "Ash", "registry": "p1"}, {"name": "Elm", "registry": "p2"}],
        # An orphan delivery whose foreign keys collide with the IDs the feed will be assigned.
        deliveries=[ball_row(7, "p1", "p2", inning_id=1, match_id=1, runs_total=50)],
    )
    match_date = feed[0]["bowled_at"].date().isoformat()
    innings = [{"team": "Blues", "overs": [{"deliveries": [first_ball, second_ball]}]}]
    undated_document = {"innings": [{"overs": [{"deliveries": [{"wickets": [{}]}]}]}]}
    documents = [
        {"info": {"dates": [match_date]}, "innings": innings},
        undated_document,
    ]
    for _ in range(2):
        added_df = loads.feed_to_warehouse(spark, folder, store.folder)
        expected = [
            (1, 1, 1, match_date, "Blues", 2, 8, 3, 1, 1),
            (2, 2, 2, "", "", 1, 10, 0, 1, 1),
        ]
        assert_same_rows(added_df, expected)
    assert_stored_tables_match(
        store.latest(), Load.onto(folder).add([{"document": d} for d in documents])
    )


def test_incremental_players_merge_matches_full_merge_and_is_idempotent(
    spark, awkward_dir, store
):
    load = Load.onto(awkward_dir).add(read_file_documents(awkward_dir))
    expected = [
        (p["name"], p["registry"], p.get("file_id")) for p in load.table("players")
    ]
    assert_same_rows(loads.players_merge(spark, awkward_dir), expected)

    tables = TableFolder(spark, awkward_dir)
    store.start_from(tables)
    merge_players(store, tables.match_files.where("file_id < 20000"))
    assert_same_rows(loads.players_merge(spark, awkward_dir, store.folder), expected)
    snapshot = store.latest()
    assert merge_players(store, tables.match_files).number == snapshot.number


def identity_of(heading):
    text_columns = ("date", "venue", "event_name", "gender", "match_type")
    return (
        *(heading[name] or "" for name in text_columns),
        heading["match_number"] or 0,
    )


def sizes_by_match(load):
    innings = group_rows(load.innings, "match_id")
    balls = group_rows(load.deliveries, "match_id")
    return {
        match["id"]: (
            match["winner"],
            len(innings[match["id"]]),
            len(balls[match["id"]]),
            sum(ball["runs_total"] or 0 for ball in balls[match["id"]]),
        )
        for match in load.match_info
    }


def test_upsert(spark, data_dir, store):
    files = sorted(
        read_file_documents(data_dir), key=lambda f: (f["modified_at"], f["file_id"])
    )
    latest_by_key = {
        identity_of(extract_match_info(file["document"])): file for file in files
    }
    latest_by_key = {key: file for key, file in latest_by_key.items() if all(key[:2])}
    stored = Load.onto(data_dir)
    stored_sizes = sizes_by_match(stored)

    def build_expected_row(match_id, outcome, file):
        return (
            match_id,
            outcome,
            file["file_id"],
            *sizes_by_match(Load().add([file]))[1],
        )

    expected = [
        (
            build_expected_row(
                match["id"], "updated", latest_by_key[identity_of(match)]
            )
            if identity_of(match) in latest_by_key
            else (match["id"], "kept", None, *stored_sizes[match["id"]])
        )
        for match in stored.match_info
    ]
    new_files = [
        latest_by_key[key]
        for key in latest_by_key.keys() - set(map(identity_of, stored.match_info))
    ]
    new_files.sort(key=lambda file: file["file_id"])
    expected += [
        build_expected_row(n, "inserted", file)
        for n, file in enumerate(new_files, max(stored_sizes) + 1)
    ]
    assert {row[1] for row in expected} == {"kept", "updated", "inserted"}
    assert_same_rows(loads.match_upsert(spark, data_dir, store.folder), expected)

    snapshot = store.latest()
    for table in ("innings", "deliveries"):
        assert snapshot.read(table).columns == get_column_names(table)
        assert snapshot.read(table).groupBy("id").count().where("count > 1").isEmpty()
    players = collect_tuples(snapshot.players)
    assert {tuple(player.values()) for player in stored.table("players")} < set(players)
    assert len(players) == len(dict(players)) == len(set(dict(players).values()))


def test_match_deduplication_preserves_other_rows(spark, awkward_dir, store):
    findings = collect_dicts(
        loads.duplicate_match_removal(spark, awkward_dir, store.folder)
    )
    removed_match_ids = {row["id"] for row in findings if row["removed"]}
    assert 0 < len(removed_match_ids) < len(findings)
    load = Load.onto(awkward_dir)
    removed_inning_ids = {
        row["id"] for row in load.innings if row["match_id"] in removed_match_ids
    }
    load.match_info = [
        row for row in load.match_info if row["id"] not in removed_match_ids
    ]
    load.innings = [row for row in load.innings if row["id"] not in removed_inning_ids]
    load.deliveries = [
        row for row in load.deliveries if row["inning_id"] not in removed_inning_ids
    ]
    assert_stored_tables_match(store.latest(), load)


def test_season_rewrite_preserves_other_partitions(
    spark, awkward_dir, empty_dir, store
):
    tables = TableFolder(spark, awkward_dir)
    first = seasons.publish_seasons(tables, store)
    balls = collect_dicts(first.read(seasons.SEASON_TABLE))
    assert_same_rows(tables.deliveries, balls)
    assert len(first.parts(seasons.SEASON_TABLE)) == len(group_rows(balls, "season"))

    second = seasons.rewrite_season(tables, store, "")
    assert (
        len(
            set(first.parts(seasons.SEASON_TABLE))
            ^ set(second.parts(seasons.SEASON_TABLE))
        )
        == 2
    )
    assert_same_rows(second.read(seasons.SEASON_TABLE), balls)
    assert_same_rows(
        seasons.read_season(second, "2019"), group_rows(balls, "season")["2019"]
    )

    third = seasons.rewrite_season(TableFolder(spark, empty_dir), store, "2019/20")
    assert_same_rows(
        third.read(seasons.SEASON_TABLE), [b for b in balls if b["season"] != "2019/20"]
    )


def test_season_partitioning_scans_deliveries_five_times(spark, tiny_dir):
    with stage_costs(spark) as stages:
        ball_count = sum(
            row["balls"]
            for row in collect_dicts(loads.season_ball_folders(spark, tiny_dir))
        )
    # One scan each to count rows, find their keys, shuffle, filter one season and read the output back.
    assert sum(stage.read_rows >= ball_count for stage in stages) == 5


@pytest.mark.parametrize("season", ["2019", "", "1877"])
def test_season_partitioning_keeps_duplicate_and_unmatched_deliveries(
    spark, tmp_path, season
):
    matched_ball = ball_row(1, "p", None, match_id=1, inning_id=1, runs_total=4)
    folder = write_tables(
        tmp_path,
        players=[{"name": "Player", "registry": "p"}],
        match_info=[{"id": 1, "season": "2019"}, {"id": 2}],
        innings=[{"id": 1, "team": "Team"}],
        deliveries=[
            matched_ball,
            matched_ball,
            ball_row(2, None, "p", match_id=2, inning_id=None, runs_total=None),
            ball_row(3, "q", "p", match_id=3, runs_total=1),
            ball_row(4, "p", "q", match_id=None, runs_total=2),
        ],
    )
    expected = [("2019", 2, 1, 8, 1, 1), ("", 3, 2, 3, 0, 1)]
    assert_same_rows(loads.season_ball_folders(spark, folder, season=season), expected)


def test_text_export_round_trips(spark, awkward_dir, tmp_path):
    tables = TableFolder(spark, awkward_dir)
    assert_stored_tables_match(
        export_tables(tables, str(tmp_path / "text")), Load.onto(awkward_dir)
    )
    with pytest.raises(ValueError, match="unknown table"):
        export_tables(tables, str(tmp_path / "other"), ["players", "umpires"])
    assert not (tmp_path / "other").exists()


def test_document_export_round_trips(spark, data_dir, tmp_path):
    exported = collect_dicts(
        loads.match_documents_export(spark, data_dir, str(tmp_path / "json"))
    )
    exported.sort(key=lambda row: row["match_id"])
    written_bytes = b"".join(map(Path.read_bytes, (tmp_path / "json").glob("part-*")))
    assert sorted(written_bytes.decode().split("\n")[:-1]) == sorted(
        row["body"] for row in exported
    )

    stored = Load.onto(data_dir)
    player_ids = {player["registry"] for player in stored.table("players")}
    innings_by_match = group_rows(stored.innings, "match_id")
    balls_by_inning = group_rows(stored.deliveries, "inning_id")

    def normalise_row(table, row):
        if table == "deliveries":
            row = row | {
                c: row[c] if row[c] in player_ids else None
                for c in PLAYER_ROLES.values()
            }
            if row["wicket"] != 1:
                row = row | dict.fromkeys(["wicket_kind", "player_out", "fielder"])
        key_columns = ("id", "inning_id", "match_id")
        return [
            row[column] or None
            for column in STORED_TABLES[table]
            if column not in key_columns
        ]

    assert [row["match_id"] for row in exported] == [
        match["id"] for match in stored.match_info
    ]
    for match, row in zip(stored.match_info, exported):
        document = parse_document("exported.json", row["body"])
        reloaded = Load().add([{"document": document}])
        innings = innings_by_match[match["id"]]
        balls = [ball for inning in innings for ball in balls_by_inning[inning["id"]]]
        for table, rows in (
            ("match_info", [match]),
            ("innings", innings),
            ("deliveries", balls),
        ):
            for reloaded_row, original_row in zip(
                reloaded.table(table), rows, strict=True
            ):
                assert normalise_row(table, reloaded_row) == normalise_row(
                    table, original_row
                )

        player_names = {
            name for ball in reloaded.deliveries for name in ball["names"].values()
        } - {None}
        assert player_names == set(extract_people(document))
        overs = [(ball["inning_id"], ball["over"] or 0) for ball in balls]
        over_count = sum(
            over != previous for previous, over in zip([None, *overs], overs)
        )
        assert over_count == len(
            group_rows(reloaded.deliveries, "inning_id", "over_pos")
        )
        assert (row["innings_count"], row["over_count"]) == (len(innings), over_count)
        assert (row["balls"], row["people"]) == (len(balls), len(player_names))
        assert row["runs"] == sum(ball["runs_total"] for ball in reloaded.deliveries)


def test_sample_has_exact_stratum_sizes_and_referential_integrity(
    spark, data_dir, store
):
    sampled = {
        row["id"]: row
        for row in collect_dicts(loads.match_sample(spark, data_dir, store.folder))
    }
    load = Load.onto(data_dir)
    stratum_sizes = Counter(
        (m["season"] or "", m["gender"] or "") for m in load.match_info
    )
    sample_sizes = Counter(
        (row["season"], row["gender"], row["group_size"]) for row in sampled.values()
    )
    assert sample_sizes == {
        (*stratum, size): -(-size // 10) for stratum, size in stratum_sizes.items()
    }

    load.match_info = [row for row in load.match_info if row["id"] in sampled]
    load.innings = [row for row in load.innings if row["match_id"] in sampled]
    load.deliveries = [row for row in load.deliveries if row["match_id"] in sampled]
    player_ids = {
        ball[column] for ball in load.deliveries for column in PLAYER_ROLES.values()
    }
    load.players = {
        name: row for name, row in load.players.items() if row["registry"] in player_ids
    }
    assert_stored_tables_match(store.latest(), load)
    for match_id, (_, innings_count, ball_count, _) in sizes_by_match(load).items():
        assert sampled[match_id]["innings_count"] == innings_count
        assert sampled[match_id]["balls"] == ball_count


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    matches_df = spark.range(5000).selectExpr(
        "id", "'2019' AS season", "'male' AS gender"
    )

    def draw_sample_ids(df, seed):
        return {
            row["id"] for row in collect_dicts(draw_stratified_sample(df, seed=seed))
        }

    sampled_ids = draw_sample_ids(matches_df, 0)
    assert (
        sampled_ids
        == draw_sample_ids(matches_df.repartition(3), 0)
        != draw_sample_ids(matches_df, 1)
    )
    assert (
        0.4 < sum(match_id < 2500 for match_id in sampled_ids) / len(sampled_ids) < 0.6
    )


def test_text_export_compresses_and_limits_rows_per_file(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def export_and_get_file_sizes(folder, **options):
        exported = export_tables(
            tables, str(tmp_path / folder), ["deliveries"], **options
        )
        assert_same_rows(exported.deliveries, balls)
        return [
            file.stat().st_size
            for file in (tmp_path / folder).glob("deliveries/part-*")
        ]

    tables = TableFolder(spark, tiny_dir)
    balls = collect_dicts(tables.deliveries)
    assert (
        sum(export_and_get_file_sizes("packed"))
        < sum(export_and_get_file_sizes("plain", compression="none")) / 10
    )
    monkeypatch.setattr("scorebook.warehouse.export.ROWS_PER_FILE", 1_000)
    assert len(export_and_get_file_sizes("cut")) >= len(balls) / 1_000 > 1
