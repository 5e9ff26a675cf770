"""First-innings run expectancy and runs added per player.

A game state (`situation`) is the format (`overs`), `overs_done` and `wickets_down` before a ball.
Only limited-overs matches with a winner are included, since others may have been cut short.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import BALLS_PER_OVER, is_legal_ball, team_runs
from scorebook.functions.values import or_zero
from scorebook.ingest.lookup import alias_player_columns
from scorebook.operators.ordering import OrderedGroups
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import HotKeys, salted_join
from scorebook.reports.innings import (
    get_decided_first_innings,
    innings_scores,
    with_running_score,
)
from scorebook.sources.tables import Tables


def run_expectancy(
    match_info: DataFrame, innings: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the mean remaining runs for each observed game state."""
    balls = _get_first_innings_balls(match_info, innings, deliveries).rows
    states = balls.select("*", _state_before_ball()).select(
        "situation.*", "inning_id", _remaining_runs()
    )
    return states.groupBy("overs", "overs_done", "wickets_down").agg(
        F.count("*").alias("balls"),
        F.count_distinct("inning_id").alias("innings_count"),
        F.avg("to_come").alias("mean_runs_to_come"),
    )


def runs_added(tables: Tables) -> DataFrame:
    """Return the runs added by each batter and saved by each bowler in first innings.

    Uses the same deliveries as `run_expectancy`: first innings of limited-overs matches with a
    winner. Remaining runs are less meaningful elsewhere, because a chase ends at its target and
    other innings can be cut short.

    A delivery's value is its runs plus the change in expected remaining runs. Unlike strike rate,
    this penalizes wickets, and early wickets more than late ones.
    """
    balls = _get_first_innings_balls(
        tables.match_info, tables.innings, tables.deliveries
    )
    balls = balls.lag(-1, next_situation=_state_before_ball()).rows
    player_cols = "batter_id", "bowler_id"
    balls = materialize(
        balls.select(
            "id",
            *player_cols,
            "runs_total",
            _state_before_ball(),
            "next_situation",
            _remaining_runs(),
        )
    )
    expected_runs = balls.groupBy("situation").agg(
        F.avg("to_come"), F.count("*").alias("balls")
    )
    expected_runs, hot_keys = HotKeys.written_with(expected_runs, "situation", "balls")
    for join_key, value_col in (("situation", "before"), ("next_situation", "after")):
        lookup = expected_runs.drop("balls").toDF(join_key, value_col)
        balls = salted_join(
            balls, lookup, join_key, "left", spread_by="id", sized_by=hot_keys
        )

    run_value = team_runs() + or_zero("after") - F.col("before")
    credit_structs = (
        F.struct(
            F.col(f"{role}_id").alias("player_id"),
            F.lit(role).alias("role"),
            value.alias("value"),
        )
        for role, value in (("batter", run_value), ("bowler", -run_value))
    )
    totals = balls.select(F.inline(F.array(*credit_structs))).groupBy(
        "player_id", "role"
    )
    totals = totals.agg(F.count("*").alias("balls"), F.sum("value").alias("runs_added"))
    with_names = totals.join(
        alias_player_columns(tables.players, "player_id", "name"), "player_id"
    )
    return with_names.select("player_id", "name", "role", "balls", "runs_added")


def _get_first_innings_balls(
    match_info: DataFrame, innings: DataFrame, deliveries: DataFrame
) -> OrderedGroups:
    first_innings = get_decided_first_innings(match_info, innings)
    totals = first_innings.join(innings_scores(deliveries), "inning_id")
    return with_running_score(
        deliveries, only=totals.selectExpr("inning_id", "overs", "runs AS total")
    )


def _state_before_ball() -> Column:
    prior_legal_balls = F.col("legal_balls") - is_legal_ball().cast("int")
    return F.struct(
        "overs",
        F.floor(prior_legal_balls / BALLS_PER_OVER).cast("int").alias("overs_done"),
        (F.col("wickets_down") - F.col("wicket")).cast("int").alias("wickets_down"),
    ).alias("situation")


def _remaining_runs() -> Column:
    return (F.col("total") - F.col("score") + team_runs()).alias("to_come")
