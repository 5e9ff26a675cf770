"""Report ordering, parameters, rounding and approximation; `test_against_sql` checks the rows."""

import pytest

from scorebook.functions.scoring import overs_to_balls, parse_match_date
from scorebook.functions.values import percentage
from scorebook.plans import loads, reports
from scorebook.reports.adhoc import run_sql
from scorebook.sources.tables import TableFolder
from scorebook.statements import statement
from tests.support.costs import stage_costs
from tests.support.invented import ball_row
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    collect_dicts,
    run_duckdb,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "name", ["team_win_records", "top_team_by_gender", "top_strike_rates"]
)
def test_row_order_matches_sql(spark, awkward_dir, name):
    expected = run_duckdb(awkward_dir, statement("reports", name)).to_pylist()
    assert collect_dicts(getattr(reports, name)(spark, awkward_dir)) == expected


def test_percentage_rounds_half_up(spark):
    counts_df = spark.createDataFrame(
        [(1, 32), (23, 4000), (2, 3), (2, 1)], "part INT, whole INT"
    )
    rounded = collect_tuples(counts_df.select(percentage("part", "whole")))
    assert rounded == [(3.13,), (0.58,), (66.67,), (200,)]


def test_parses_overs_notation_and_match_dates(spark):
    rows = [
        (17.4, "2020-02-29"),
        (20.0, "2019-02-29"),
        (0.1, "2019-06-01\n"),
        (4.3, "2019"),
    ]
    raw_df = spark.createDataFrame(rows, "overs DOUBLE, date STRING")
    parsed_df = raw_df.select(overs_to_balls("overs"), parse_match_date().isNotNull())
    assert collect_tuples(parsed_df) == [
        (106, True),
        (120, False),
        (1, False),
        (27, False),
    ]


def test_leaderboard_breaks_ties_by_name_and_sorts_nulls_last(spark, tmp_path):
    runs = {"b": 4, "B": 4, "a": None, "c": 0}
    folder = write_tables(
        tmp_path,
        players=[{"name": name, "registry": name} for name in runs],
        match_info=[{"id": 0, "season": "2019"}],
        innings=[{"id": 0, "match_id": 0}],
        deliveries=[
            ball_row(n, name, None, runs_batter=runs[name])
            for n, name in enumerate(runs)
        ],
    )
    expected = [("B", 400), ("b", 400), ("c", 0), ("a", None)]
    assert (
        collect_tuples(reports.top_strike_rates(spark, folder, season=2019)) == expected
    )
    assert (
        collect_tuples(reports.top_strike_rates(spark, folder, "2019", limit=1))
        == expected[:1]
    )
    assert reports.top_strike_rates(spark, folder, "2019/20").isEmpty()


@pytest.mark.parametrize("bowler", ["t quorvane", "Nobody", "G 🏏"])
def test_unknown_or_inactive_bowler_returns_no_rows(spark, awkward_dir, bowler):
    result_df = reports.strike_rates_vs_bowler(spark, awkward_dir, bowler)
    assert result_df.columns == ["name", "deliveries", "total_runs", "strike_rate"]
    assert result_df.isEmpty()


def test_short_chase_matches_hand_computed_results(spark, tmp_path):
    run_out = {"wicket": 1, "wicket_kind": "run out", "player_out": "b"}
    balls = [(None, 1, {}), (0, 4, {}), (1, 0, run_out), (None, 2, {}), (2, 6, {})]
    folder = write_tables(
        tmp_path,
        match_info=[{"id": 0, "match_type": "T20", "gender": "male"}],
        innings=[{"id": 0, "match_id": 0, "target_runs": 7}],
        deliveries=[
            ball_row(
                n, "a", "x", over=over, runs_batter=runs, runs_total=runs, **overrides
            )
            | {"non_striker_id": "b" if n < 3 else "c"}
            for n, (over, runs, overrides) in enumerate(balls)
        ],
    )
    overs_df = reports.over_summaries(spark, folder).select(
        "over", "runs", "score", "wickets_down"
    )
    assert sorted(collect_tuples(overs_df)) == [
        (0, 5, 5, 0),
        (1, 2, 7, 1),
        (2, 6, 13, 1),
    ]
    assert collect_tuples(
        reports.innings_totals(spark, folder).select("runs", "wickets")
    ) == [(13, 1)]
    survival_df = reports.batting_survival(spark, folder).select(
        "score", "at_risk", "dismissed"
    )
    assert sorted(collect_tuples(survival_df)) == [(0, 3, 1), (13, 1, 0)]
    assert collect_tuples(loads.play_audit(spark, folder)) == [("ball_after_target", 4)]


def test_runs_added_covers_first_innings_of_decided_matches(spark, tmp_path):
    scores = [("a", 6, 0), ("b", 0, 1), ("b", 4, 1), ("b", 4, 2)]
    folder = write_tables(
        tmp_path,
        players=[{"name": name, "registry": name} for name in "ab"],
        match_info=[
            {"id": n, "overs": 20, "winner": winner}
            for n, winner in enumerate(["R", "R", ""])
        ],
        innings=[
            {"id": n, "match_id": match_id} for n, (_, _, match_id) in enumerate(scores)
        ],
        deliveries=[
            ball_row(n, batter, None, runs_total=runs, inning_id=n, match_id=match_id)
            for n, (batter, runs, match_id) in enumerate(scores)
        ],
    )
    runs_added_df = reports.player_runs_added(spark, folder).select(
        "name", "balls", "runs_added"
    )
    assert sorted(collect_tuples(runs_added_df)) == [("a", 1, 3), ("b", 1, -3)]


def test_sql_parameters_are_bound_as_literals(spark, awkward_dir):
    tables = TableFolder(spark, awkward_dir)
    query = "SELECT registry FROM players WHERE name = :name"
    assert collect_tuples(run_sql(tables, query, {"name": "D O'Dunn"})) == [("p4",)]
    # Simulate a SQL injection attempt.
    injection_df = run_sql(tables, query, {"name": "' OR ''='"})
    assert (injection_df.columns, injection_df.count()) == (["registry"], 0)
    assert collect_tuples(
        run_sql(tables, "SELECT id FROM matches WHERE id = ?", [3])
    ) == [(3,)]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = run_duckdb(
        data_dir,
        """
        SELECT if(grouping(s) = 1, 'all', 'season') AS level, coalesce(s, '') AS season,
               count(*) AS balls,
               count(DISTINCT batter_id) AS batters, count(DISTINCT bowler_id) AS bowlers,
               count(DISTINCT batter_id || '>' || bowler_id) AS matchups
        FROM deliveries
        JOIN (SELECT id AS match_id, coalesce(season, '') AS s FROM match_info) USING (match_id)
        GROUP BY ROLLUP (s) ORDER BY 1, 2
        """,
    ).to_pylist()
    estimates = reports.approx_distinct_matchups(spark, data_dir)
    estimates = collect_dicts(estimates.orderBy("level", "season"))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        approx_counts = {
            n: pytest.approx(exact[n], rel=0.03)
            for n in ("batters", "bowlers", "matchups")
        }
        assert estimate == exact | approx_counts


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    batter_scores = run_duckdb(
        data_dir,
        """
        SELECT coalesce(match_type, '') AS match_type, coalesce(gender, '') AS gender,
               sum(coalesce(runs_batter, 0))::DOUBLE AS runs, 100 * runs / count(*) AS strike_rate
        FROM deliveries JOIN match_info AS m ON m.id = match_id
        WHERE batter_id IS NOT NULL GROUP BY 1, 2, batter_id, match_id, inning_id
        """,
    )
    groups = group_rows(batter_scores.to_pylist(), "match_type", "gender")
    estimates = collect_dicts(reports.approx_score_quantiles(spark, data_dir))
    assert len(estimates) == 10 * len(groups)
    for row in estimates:
        values = sorted(
            score[row["measure"]] for score in groups[row["match_type"], row["gender"]]
        )
        min_rank = values.index(row["estimate"]) + 1
        max_rank = min_rank + values.count(row["estimate"]) - 1
        tolerance = 0.005 * len(values) + 1
        assert row["knocks"] == len(values)
        assert (
            min_rank - tolerance
            <= len(values) * row["percentile"] / 100
            <= max_rank + tolerance
        )


def test_partnerships_aggregate_balls_before_shuffle(spark, small_dir):
    with stage_costs(spark) as stages:
        ball_count = sum(
            row["balls"]
            for row in collect_dicts(reports.partnerships(spark, small_dir))
        )
    assert sum(stage.shuffled_rows for stage in stages) < ball_count / 5


@pytest.mark.parametrize("is_huge", [False, True])
def test_partnerships_handle_recurring_pairs_nulls_and_duplicates(
    spark, tmp_path, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    balls_by_innings = {
        # The batter is null on one ball of a partnership, and the ids have gaps.
        1: [(1, "b", "a", 0), (5, None, "a", 0), (9, "a", "b", 1), (20, "c", "b", 0)],
        # A dismissed batter is replaced by a player with the same name.
        2: [(1, "a", "b", 1), (2, "a", "b", 0)],
        # A pair reappears after a wicket and a ball faced by a different pair.
        3: [(1, "a", "b", 0), (2, None, None, 1), (3, "a", "c", 0), (4, "a", "b", 0)],
        # Duplicate rows, without and with a wicket.
        4: [(1, "a", None, 0)] * 2,
        5: [(1, "a", "b", 1)] * 2,
        # A ball has a null id, wicket or inning_id.
        6: [(None, "a", "b", 1), (1, "a", "c", 0)],
        7: [(1, "a", "b", 0), (2, "a", "b", None)],
        None: [(1, "a", "b", 1), (2, "a", "b", 0)],
    }
    balls = [
        ball_row(
            ball_id,
            batter,
            None,
            non_striker_id=non_striker,
            wicket=wicket,
            inning_id=n,
            runs_total=2,
        )
        for n, innings_balls in balls_by_innings.items()
        for ball_id, batter, non_striker, wicket in reversed(innings_balls)
    ]
    expected = [
        (1, 1, "a", "b", 3, 6, 6, False),
        (1, 2, "b", "c", 1, 2, 8, True),
        (2, 1, "a", "b", 1, 2, 2, False),
        (2, 2, "a", "b", 1, 2, 4, True),
        (3, 1, "a", "b", 2, 4, 4, False),
        (3, 2, "a", "c", 2, 4, 8, True),
        (4, 1, "a", None, 2, 4, 4, True),
        (5, 1, "a", "b", 1, 2, 2, False),
        (5, 2, "a", "b", 1, 2, 4, False),
        (6, 1, None, None, 1, 2, None, False),
        (6, 2, "a", "c", 1, 2, 4, True),
        (7, 1, "a", "b", 1, 2, 2, True),
        (7, None, "a", "b", 1, 2, 4, None),
        (None, 1, "a", "b", 1, 2, 2, False),
        (None, 2, "a", "b", 1, 2, 4, True),
    ]
    folder = write_tables(tmp_path, deliveries=balls)
    assert_same_rows(reports.partnerships(spark, folder), expected)
