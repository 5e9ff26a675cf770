"""End-to-end tests of tables and reports against hand-computed results for six synthetic files."""

from pathlib import Path

import pytest

from scorebook.plans import documents, graph, loads, reports
from scorebook.warehouse.store import open_tables
from tests.support.invented import file_row, make_zip
from tests.support.tables import assert_same_rows, collect_tuples, write_tables

MEMBER_NAMES = ["b.json", "a.json", "sub/c.json", "d.json", "e.json", "f.json"]
EXAMPLE_FOLDER = Path(__file__).parent / "worked_example"
MEMBERS = [(name, (EXAMPLE_FOLDER / name).read_text()) for name in MEMBER_NAMES]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    members = [
        MEMBERS[0],
        ("README.txt", "not JSON"),
        *MEMBERS[1:],
        ("g.JSON", "not JSON"),
    ]
    (folder / "matches.zip").write_bytes(make_zip(members))
    loads.warehouse_refresh(spark, str(folder), str(folder / "tables"))
    return str(folder / "tables")


def test_players_and_matches(spark, loaded):
    tables = open_tables(spark, loaded)
    names = ["A Ash", "B Birch", "C Cedar", "D Dunn", "E Elm", "F Fir"]
    assert_same_rows(
        tables.players, list(zip(names, ["p1", "p2", "p3", "p4", "p9", "p6"]))
    )
    columns = [
        "id",
        "date",
        "season",
        "gender",
        "winner",
        "win_by_wickets",
        "umpire1",
        "umpire2",
    ]
    assert_same_rows(
        tables.match_info.select(columns),
        [
            (1, "2019-06-01", "2019", "male", "Reds", 0, "Ump 1", "Ump 2"),
            (2, "", "2019", "male", "", 0, "Ump 1", ""),
            (3, "", "2019/20", "male", "Blues", 7, "", ""),
            (4, "", "2019", "female", "Golds", 0, "", ""),
            (5, "", "2019", "female", "Golds", 0, "", ""),
            (6, "", "", "", "", 0, "", ""),
        ],
    )


def test_innings_and_deliveries(spark, loaded):
    tables = open_tables(spark, loaded)
    assert_same_rows(
        tables.innings,
        [
            (1, "Reds", 0.0, 0, 1),
            (2, "Blues", 20.0, 7, 1),
            (3, "Reds", 0.0, 0, 2),
            (4, "Reds", 0.0, 0, 3),
            (5, "Blues", 17.4, 19, 3),
            (6, "Blues", 0.0, 0, 3),
            (7, "Golds", 0.0, 0, 4),
            (8, "Greys", 0.0, 0, 4),
        ],
    )
    assert_same_rows(
        tables.deliveries,
        [
            (1, "p2", "p3", "p1", 0.0, 1, 0, 0, 0, 0, 0, 1, 1, 0, None, None, None, 1),
            (2, "p1", "p3", "p2", 0.0, 4, 0, 0, 0, 0, 0, 4, 1, 0, None, None, None, 1),
            (3, "p1", "p3", "p2", 0.0, 0, 1, 0, 0, 0, 1, 1, 1, 0, None, None, None, 1),
            (
                4,
                "p1",
                "p3",
                "p2",
                0.0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                1,
                1,
                "caught",
                "p1",
                "p4",
                1,
            ),
            (5, "p3", "p1", "p4", 0.0, 1, 0, 0, 0, 0, 0, 1, 2, 0, None, None, None, 1),
            (6, "p1", "p3", None, 0.0, 6, 0, 1, 0, 0, 1, 7, 4, 0, None, None, None, 3),
            (7, None, "p3", "p1", 0.0, 2, 0, 0, 0, 0, 0, 2, 4, 0, None, None, None, 3),
            (8, "p9", "p4", "p1", 1.0, 0, 0, 0, 1, 2, 3, 8, 4, 0, None, None, None, 3),
            (
                9,
                "p9",
                "p4",
                "p1",
                1.0,
                1,
                0,
                0,
                0,
                0,
                0,
                1,
                4,
                1,
                "run out",
                "p9",
                None,
                3,
            ),
            (
                10,
                "p3",
                "p9",
                "p4",
                0.0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                5,
                1,
                "bowled",
                "p3",
                None,
                3,
            ),
            (11, "p4", "p9", "p3", 0.0, 3, 0, 0, 0, 0, 0, 3, 6, 0, None, None, None, 3),
        ],
    )


def test_reports(spark, loaded):
    assert collect_tuples(reports.team_win_records(spark, loaded)) == [
        ("2019/20", "male", "Blues", 1, 1, 100),
        ("2019", "female", "Golds", 2, 1, 200),
        ("2019", "male", "Reds", 1, 2, 50),
    ]
    expected_top_teams = [("female", "Golds", 200), ("male", "Reds", 50)]
    assert (
        collect_tuples(reports.top_team_by_gender(spark, loaded)) == expected_top_teams
    )
    expected_top_batters = [
        ("A Ash", 600),
        ("D Dunn", 300),
        ("E Elm", 50),
        ("C Cedar", 0),
    ]
    assert (
        collect_tuples(reports.top_strike_rates(spark, loaded)) == expected_top_batters
    )
    expected_matchups = [("A Ash", 4, 10, 250.0), ("B Birch", 1, 1, 100.0)]
    assert_same_rows(
        reports.strike_rates_vs_bowler(spark, loaded, "C Cedar"), expected_matchups
    )
    for non_bowler in ("B Birch", "Nobody"):
        assert reports.strike_rates_vs_bowler(spark, loaded, non_bowler).isEmpty()


def test_graph(spark, loaded):
    roles = dict.fromkeys(["p1", "p3", "p4", "p9"], "bowler") | {"p2": "batsman"}
    assert_same_rows(graph.matchup_vertices(spark, loaded), list(roles.items()))
    edges = [("p1", "p3", 4), ("p2", "p3", 1), ("p3", "p1", 1)]
    edges += [("p3", "p9", 1), ("p4", "p9", 1), ("p9", "p4", 2)]
    assert_same_rows(graph.matchup_edges(spark, loaded), edges)


def test_unresolved_names(spark, tmp_path):
    files = [file_row(n, body, name) for n, (name, body) in enumerate(MEMBERS)]
    unresolved_df = documents.unresolved_names(
        spark, write_tables(tmp_path, match_files=files)
    )
    assert_same_rows(
        unresolved_df.drop("file_id"),
        [
            (6, "non_striker", "B Birch-Lee"),
            (7, "batter", "B Birch-Lee"),
            (9, "fielder", "F Fir"),
        ],
    )
