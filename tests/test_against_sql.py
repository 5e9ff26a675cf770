"""Check that each job with a reference SQL query matches that query's schema and rows."""

from importlib.resources import files

import pyarrow as pa
import pytest

from scorebook.plans import documents, graph, loads, reports, streams
from scorebook.statements import statement
from tests.support.tables import assert_same_rows, run_duckdb

QUERIES_WITH_REFERENCE_SQL = {
    ("graph", "matchup_edges"): graph.matchup_edges,
    ("graph", "matchup_triangles"): graph.matchup_triangles,
    ("graph", "matchup_vertices"): graph.matchup_vertices,
    ("ingest", "player_lookup"): documents.player_lookup,
    ("reports", "all_matchup_strike_rates"): reports.all_matchup_strike_rates,
    ("reports", "ball_by_ball_state"): reports.ball_by_ball_state,
    ("reports", "batter_recent_form"): reports.batter_recent_form,
    ("reports", "batting_milestones"): reports.batting_milestones,
    ("reports", "batting_scorecards"): reports.batting_scorecards,
    ("reports", "batting_survival"): reports.batting_survival,
    ("reports", "bowling_scorecards"): reports.bowling_scorecards,
    ("reports", "dismissals_by_bowler"): reports.sql_over_tables,
    ("reports", "event_standings"): reports.event_standings,
    ("reports", "head_to_head"): reports.head_to_head,
    ("reports", "innings_totals"): reports.innings_totals,
    ("reports", "match_results"): reports.match_results,
    ("reports", "official_records"): reports.official_records,
    ("reports", "over_summaries"): reports.over_summaries,
    ("reports", "partnerships"): reports.partnerships,
    ("reports", "player_careers"): reports.player_careers,
    ("reports", "player_match_log"): reports.player_match_log,
    ("reports", "player_runs_added"): reports.player_runs_added,
    ("reports", "player_team_spells"): reports.player_team_spells,
    ("reports", "run_expectancy"): reports.run_expectancy,
    ("reports", "season_strike_rate_leaders"): reports.season_strike_rate_leaders,
    ("reports", "strike_rates_vs_bowler"): reports.strike_rates_vs_bowler,
    ("reports", "team_phase_rates"): reports.team_phase_rates,
    ("reports", "team_win_records"): reports.team_win_records,
    ("reports", "team_win_streaks"): reports.team_win_streaks,
    ("reports", "top_strike_rates"): reports.top_strike_rates,
    ("reports", "top_team_by_gender"): reports.top_team_by_gender,
    ("reports", "toss_advantage"): reports.toss_advantage,
    ("reports", "venue_par_scores"): reports.venue_par_scores,
    ("reports", "wicket_streaks"): reports.wicket_streaks,
    ("streaming", "correction_pairs"): streams.stream_correction_pairs,
    ("streaming", "live_balls"): streams.stream_ball_upsert,
    ("streaming", "live_scores"): streams.stream_live_scores,
    ("streaming", "matchup_totals"): streams.stream_matchup_totals,
    ("streaming", "play_sessions"): streams.stream_play_sessions,
    ("streaming", "scoring_windows"): streams.stream_scoring_windows,
    ("warehouse", "column_profile"): loads.table_export,
    ("warehouse", "feed_innings"): loads.feed_to_warehouse,
    ("warehouse", "play_audit"): loads.play_audit,
    ("warehouse", "repairs"): loads.warehouse_repair,
    ("warehouse", "table_profile"): loads.table_profile,
    ("warehouse", "repeated_matches"): loads.duplicate_match_removal,
    ("warehouse", "season_totals"): loads.season_ball_folders,
    ("warehouse", "warehouse_audit"): loads.warehouse_audit,
}

SPARK_TYPES = {"int32": "int", "int64": "bigint", "bool": "boolean"}


def spark_type(dtype: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else SPARK_TYPES.get(str(dtype), str(dtype))
    )


@pytest.mark.parametrize("package, name", QUERIES_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, package, name):
    expected = run_duckdb(data_dir, statement(package, name))
    result_df = QUERIES_WITH_REFERENCE_SQL[package, name](spark, data_dir)
    assert expected.num_rows > 0
    assert result_df.dtypes == [
        (field.name, spark_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(result_df, expected.to_pylist())


def test_every_sql_file_is_covered():
    sql_files = {
        (path.parts[-3], path.stem) for path in files("scorebook").glob("*/sql/*.sql")
    }
    assert sql_files == set(QUERIES_WITH_REFERENCE_SQL)
