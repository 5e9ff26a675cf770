"""Player reports: career statistics, match logs and team history."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    bat_runs,
    is_bowler_wicket,
    is_dismissal,
    is_legal_ball,
    is_wicket,
)
from scorebook.functions.values import is_non_empty, or_zero, sum_columns
from scorebook.ingest.lookup import find_player_id
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize
from scorebook.reports.batting import batting_totals
from scorebook.reports.fixtures import key_by_inning_id, key_by_match_id
from scorebook.schemas import PLAYER_ROLES

DISMISSAL_CREDITS = ("outs", "wickets", "catches")


def player_careers(
    players: DataFrame, deliveries: DataFrame, match_info: DataFrame
) -> DataFrame:
    """Return career batting, bowling, catch and award statistics with one row per player.

    Players who never played have zero counts. Retiring hurt does not count as a dismissal. A
    caught-and-bowled dismissal credits the catch to the bowler.
    """
    player_ids = F.explode(
        F.array("batter_id", "non_striker_id", "bowler_id", "fielder")
    )
    appearances = deliveries.select("match_id", player_ids.alias("registry")).dropna()
    match_counts = appearances.groupBy("registry").agg(
        F.count_distinct("match_id").alias("match_count")
    )

    batter_innings = batting_totals(deliveries, "inning_id").withColumnRenamed(
        "batter_id", "registry"
    )
    batting_stats = batter_innings.groupBy("registry").agg(
        *sum_columns("balls", "runs"), F.max("runs").alias("best_score")
    )
    awards = match_info.groupBy(F.col("player_of_match").alias("name"))
    awards = awards.agg(F.count("*").alias("awards"))

    careers = players.join(awards, "name", "left")
    for stats in (match_counts, batting_stats, _count_dismissal_credits(deliveries)):
        careers = careers.join(stats, "registry", "left")
    return careers.select(
        "registry",
        "name",
        *map(or_zero, ("match_count", "balls", "runs")),
        "best_score",
        or_zero("outs"),
        F.try_divide(or_zero("runs"), "outs").alias("batting_average"),
        *map(or_zero, ("wickets", "catches", "awards")),
    )


def match_log(players: DataFrame, deliveries: DataFrame, player: str) -> DataFrame:
    """Return per-match statistics for the player with this exact name, or no rows if not found.

    A match is included if any delivery references the player in any role. This predicate is pushed
    down to the scan, which skips row groups without the player (see `scorebook.warehouse.skipping`).
    """
    player_id = F.lit(find_player_id(players, player))
    has_role = {
        role: F.col(column) == player_id for role, column in PLAYER_ROLES.items()
    }
    player_balls = deliveries.where(reduce(or_, has_role.values()))
    return player_balls.groupBy("match_id").agg(
        F.count_if(has_role["batter"]).alias("balls_faced"),
        F.sum(F.when(has_role["batter"], bat_runs()).otherwise(0)).alias("runs"),
        F.count_if(has_role["player_out"] & is_dismissal()).alias("outs"),
        F.count_if(has_role["bowler"] & is_legal_ball()).alias("balls_bowled"),
        F.count_if(has_role["bowler"] & is_bowler_wicket()).alias("wickets"),
        F.count_if(has_role["fielder"] & is_wicket()).alias("fielded"),
    )


def team_spells(
    deliveries: DataFrame, innings: DataFrame, match_info: DataFrame
) -> DataFrame:
    """Group each player's consecutive dated matches batting for the same team into spells.

    Returning to a previous team starts a new spell; a gap between matches alone does not.
    """
    batter_ids = F.explode(F.array("batter_id", "non_striker_id")).alias("player_id")
    batter_innings = deliveries.select("inning_id", batter_ids).dropna().distinct()
    team_innings = key_by_inning_id(innings).where(is_non_empty("team"))
    team_innings = team_innings.join(
        key_by_match_id(match_info).where(is_non_empty("date")), "match_id"
    )
    order_cols = ["date", "match_id", "team"]
    appearances = batter_innings.join(team_innings, "inning_id").select(
        "player_id", *order_cols
    )
    appearances = materialize(appearances.distinct())
    with_spell_no = (
        order_groups(appearances, ["player_id"], order_cols)
        .lag(previous_team="team")
        .running_sum(spell_no=~F.col("team").eqNullSafe(F.col("previous_team")))
    )
    return with_spell_no.rows.groupBy("player_id", "spell_no", "team").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("appearances"),
    )


def _count_dismissal_credits(deliveries: DataFrame) -> DataFrame:
    def build_credit(measure: str, player: str, condition: Column) -> Column:
        credited_id = F.when(condition, F.col(player))
        return F.struct(F.lit(measure).alias("measure"), credited_id.alias("registry"))

    wicket_kind = F.col("wicket_kind")
    credit_structs = F.array(
        build_credit("outs", "player_out", is_dismissal()),
        build_credit("wickets", "bowler_id", is_bowler_wicket()),
        build_credit("catches", "fielder", wicket_kind == "caught"),
        build_credit("catches", "bowler_id", wicket_kind == "caught and bowled"),
    )
    player_credits = (
        deliveries.where(is_wicket()).select(F.inline(credit_structs)).dropna()
    )
    return player_credits.groupBy("registry").agg(
        *(
            F.count_if(F.col("measure") == name).alias(name)
            for name in DISMISSAL_CREDITS
        )
    )
