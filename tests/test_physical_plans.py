"""Physical plan tests for behavior at scale: scans, shuffles and Python execution."""

import re

import pytest

from scorebook.operators.shards import join_colocated, materialize_sharded
from scorebook.operators.skew import TASK_ROWS_SETTING
from scorebook.plans import graph, reports
from scorebook.plans.catalogue import JOBS
from scorebook.sources.documents import is_readable, parse_in_jvm
from scorebook.sources.tables import TableFolder
from scorebook.warehouse.profile import table_profile
from scorebook.warehouse.seasons import denormalize_balls
from scorebook.warehouse.store import Draft
from tests.support.plans import exchanged_columns, count_exchanges
from tests.support.tables import assert_same_rows, write_tables

REPORTS = [name for name, job in JOBS.items() if job.__module__ == reports.__name__]


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_broadcast_python_and_single_partition(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, tiny_dir))
    assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan)
    # Merging the per-season sketches is the only step that runs on a single partition.
    assert ("SinglePartition" in plan) == (name == "approx_distinct_matchups")


def test_documents_are_parsed_once_without_python_or_shuffle(spark, tiny_dir, plan_of):
    files_df = TableFolder(spark, tiny_dir).read("match_files")
    plan = plan_of(parse_in_jvm(files_df).where(is_readable()))
    assert plan.count("from_json(StructField(items") == 1
    assert not re.search("Exchange|Python|InArrow", plan)


def test_bowler_and_season_filters_are_pushed_down(spark, tiny_dir, plan_of):
    assert "EqualTo(bowler_id," in plan_of(
        reports.strike_rates_vs_bowler(spark, tiny_dir)
    )
    plan = plan_of(reports.top_strike_rates(spark, tiny_dir))
    assert "EqualTo(season,2019/20)" in plan and "TakeOrderedAndProject" in plan


def test_edges_prune_columns_and_shuffle_once_after_partial_count(
    spark, tiny_dir, plan_of
):
    plan = plan_of(graph.matchup_edges(spark, tiny_dir))
    assert "ReadSchema: struct<batter_id:string,bowler_id:string>" in plan
    assert plan.count("hashpartitioning") == 1 and "partial_count" in plan


def test_season_leaders_apply_window_limit_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(reports.season_strike_rate_leaders(spark, tiny_dir))
    assert "row_number(), 10, Partial" in plan


def test_season_filter_is_applied_before_aggregation(spark, tiny_dir, plan_of):
    tree = plan_of(reports.top_strike_rates(spark, tiny_dir)).partition("\n\n")[0]
    assert "HashAggregate" not in tree.partition("LeftSemi")[2]


def test_dismissals_are_aggregated_before_bowler_join(spark, tiny_dir, plan_of):
    tree = plan_of(reports.sql_over_tables(spark, tiny_dir))
    assert tree.index("Join") < tree.index("Aggregate")


@pytest.mark.parametrize(
    "name, key",
    [
        ("batting_scorecards", "player_id"),
        ("batting_milestones", "balls_taken"),
        ("player_runs_added", "situation"),
        ("registry_conflicts", "name"),
        ("namesake_split", "player_id"),
        ("unseen_matchup_forecast", "bowler_id"),
    ],
)
def test_hot_keys_are_salted(spark, small_dir, configure, plan_of, name, key):
    configure({TASK_ROWS_SETTING: 2})
    plan = plan_of(JOBS[name](spark, small_dir))
    assert re.search(rf"hashpartitioning\(.*{key}#\w+, _salt", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_colocated_join_shuffles_only_narrow_side(spark, as_if_huge, how):
    df = spark.range(0, 7_000, numPartitions=3).selectExpr(
        "id % 6000 AS n", "'wide' AS load"
    )
    wide_df = materialize_sharded(df, "key")
    narrow_df = wide_df.where("n % 3 = 0").selectExpr(
        "key", "explode(array(n, -n)) AS note"
    )
    colocated_df = join_colocated(wide_df, narrow_df, "key", how)
    baseline_df = wide_df.join(narrow_df, "key", how)
    assert_same_rows(colocated_df, [row.asDict() for row in baseline_df.collect()])
    assert "load" not in exchanged_columns(
        colocated_df
    ) and "load" in exchanged_columns(baseline_df)
    assert len(wide_df.inputFiles()) <= 9
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    "name",
    [
        "deliveries_unnest",
        "dismissals_unnest",
        "unresolved_names",
        "misattributed_balls",
    ],
)
def test_parsed_balls_are_never_shuffled(spark, tiny_dir, as_if_huge, name):
    result_df = JOBS[name](spark, tiny_dir)
    assert "balls" not in exchanged_columns(result_df)
    result_df.collect()
    assert "balls" not in exchanged_columns(result_df)


@pytest.mark.parametrize(
    "name", ["warehouse_refresh_strict", "warehouse_append", "match_upsert"]
)
def test_loads_write_balls_without_shuffling_them(
    spark, tiny_dir, plan_of, monkeypatch, name
):
    original_write = Draft._write
    shuffled_columns = set()

    def spy_write(txn, tables, options):
        shuffled_columns.update(*(exchanged_columns(df) for df in tables.values()))
        return original_write(txn, tables, options)

    monkeypatch.setattr(Draft, "_write", spy_write)
    JOBS[name](spark, tiny_dir)
    assert "identifiers" in shuffled_columns and "balls" not in shuffled_columns


def test_only_balls_with_unresolved_names_are_exploded_by_role(
    spark, tiny_dir, plan_of
):
    tree = plan_of(JOBS["unresolved_names"](spark, tiny_dir)).partition("\n\n")[0]
    assert re.search(r"(?s)Generate.*Filter.*Generate.*Join Inner", tree)


def test_profile_repartitions_keys_before_counting(spark, tmp_path):
    innings = [{"id": key, "match_id": 1} for key in (0, 7, 7, 9, None)]
    tables = TableFolder(spark, write_tables(tmp_path, innings=innings))
    profile_df = table_profile(tables, ["innings"])
    assert "id" in exchanged_columns(
        profile_df
    ) and "match_id" not in exchanged_columns(profile_df)
    expected = ("innings", "id", 5, 1, 1, 3, 2, None, None, 0.0, 9.0)
    assert_same_rows(profile_df.where("column_name = 'id'"), [expected])


def test_balls_join_batter_and_bowler_features_in_one_shuffle(
    spark, tiny_dir, as_if_huge
):
    assert count_exchanges(JOBS["ball_outcome_model"](spark, tiny_dir), "kind") == 1


@pytest.mark.parametrize("season", [None, "2019/20", ""])
def test_denormalized_balls_are_shuffled_once(spark, tiny_dir, as_if_huge, season):
    assert (
        count_exchanges(
            denormalize_balls(TableFolder(spark, tiny_dir), season), "runs_total"
        )
        == 1
    )
