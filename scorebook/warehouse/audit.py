"""Referential integrity and consistency checks for the stored tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
    is_dismissal,
    is_legal_ball,
    is_wicket,
    team_runs,
)
from scorebook.functions.values import is_non_empty
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize
from scorebook.reports.fixtures import key_by_inning_id
from scorebook.sources.tables import Tables

REQUIRED_PLAYER_COLUMNS = ("batter_id", "bowler_id", "non_striker_id")


def audit(tables: Tables) -> DataFrame:
    """Return one `check_name, row_id` row per violation, or no rows if all checks pass.

    Checks on `deliveries`:

    - `ball_parent`: no innings matches both the delivery's `inning_id` and `match_id`;
    - `unknown_player`: the batter, bowler or non-striker is null or not in `players`;
    - `runs_mismatch`: the total is not the batter's runs plus the extras;
    - `wicket_without_player`: a wicket has a null `player_out`.

    On `innings`: `innings_parent` (its match is missing) and `innings_without_balls`.
    On `match_info`: `match_without_innings` and `winner_never_batted`.
    """
    deliveries = tables.deliveries
    innings = tables.innings
    matches = tables.match_info
    is_total_valid = F.col("runs_total") == F.col("runs_batter").cast("bigint") + F.col(
        "runs_extra"
    )
    violations = _get_failed_checks(
        deliveries,
        unknown_player=reduce(or_, map(F.isnull, REQUIRED_PLAYER_COLUMNS)),
        runs_mismatch=~is_total_valid.eqNullSafe(True),
        wicket_without_player=is_wicket() & F.col("player_out").isNull(),
    )

    # Check each distinct foreign key once and join only the orphaned keys back to the deliveries.
    # They are usually few enough to broadcast, which avoids shuffling the deliveries.
    join_keys = ["inning_id", "match_id"]
    parent_keys = materialize(deliveries.select(join_keys).distinct())
    orphaned_keys = materialize(
        parent_keys.join(key_by_inning_id(innings), join_keys, "left_anti")
    )
    player_id = F.explode(F.array(*REQUIRED_PLAYER_COLUMNS)).alias("registry")
    player_refs = deliveries.dropna(subset=REQUIRED_PLAYER_COLUMNS).select(
        "id", player_id
    )
    referenced_ids = player_refs.select("registry").distinct()
    unknown_ids = materialize(
        referenced_ids.join(tables.players, "registry", "left_anti")
    )

    batting_teams = innings.selectExpr("match_id AS id", "team AS winner")
    failures_by_check = {
        "ball_parent": deliveries.join(orphaned_keys, join_keys, "left_semi"),
        "unknown_player": player_refs.join(unknown_ids, "registry", "left_semi")
        .select("id")
        .distinct(),
        "innings_parent": _anti_join(innings, matches.selectExpr("id AS match_id")),
        "innings_without_balls": _anti_join(
            innings, parent_keys.selectExpr("inning_id AS id")
        ),
        "match_without_innings": _anti_join(matches, batting_teams.select("id")),
        "winner_never_batted": _anti_join(
            matches.where(is_non_empty("winner")), batting_teams
        ),
    }
    for check_name, failed_df in failures_by_check.items():
        violations = violations.union(failed_df.select(F.lit(check_name), "id"))
    return violations


def audit_cricket_rules(deliveries: DataFrame, innings: DataFrame) -> DataFrame:
    """Return one `check_name, row_id` row for each rule of cricket that a delivery violates.

    - `over_too_long`: a legal ball after the sixth of its over;
    - `ball_after_all_out`: ten batters were already out;
    - `ball_after_target`: the target had already been reached;
    - `player_in_two_places`: one identifier has two roles on the delivery, which suggests that
      players with the same name were merged.
    """
    over = F.col("over")
    running_totals = (
        order_groups(deliveries, ["inning_id"], ["id"])
        .running_sum(
            score=team_runs(), outs=is_dismissal(), legal_balls=is_legal_ball()
        )
        .lag(previous_over="over", score_before="score", outs_before="outs")
    )
    prior_legal_balls = F.col("legal_balls") - is_legal_ball().cast("int")
    is_new_over = ~over.eqNullSafe(F.col("previous_over"))
    running_totals = running_totals.running_max(
        before_over=F.when(is_new_over, prior_legal_balls)
    ).rows
    counts_toward_over = over.isNotNull() & is_legal_ball()
    ball_in_over = F.when(
        counts_toward_over, F.col("legal_balls") - F.col("before_over")
    )
    batter, bowler, non_striker = map(F.col, REQUIRED_PLAYER_COLUMNS)
    targets = (
        key_by_inning_id(innings)
        .where(F.col("target_runs") > 0)
        .select("inning_id", "target_runs")
    )
    return _get_failed_checks(
        running_totals.join(targets, "inning_id", "left"),
        over_too_long=ball_in_over > BALLS_PER_OVER,
        ball_after_all_out=F.col("outs_before") >= WICKETS_PER_INNINGS,
        ball_after_target=F.col("score_before") >= F.col("target_runs"),
        player_in_two_places=batter.isin(bowler, non_striker) | (bowler == non_striker),
    )


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns, "left_anti")


def _get_failed_checks(df: DataFrame, **failure_conditions: Column) -> DataFrame:
    failed = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    return df.select(
        F.explode(failed).alias("check_name"), F.col("id").alias("row_id")
    ).dropna()
