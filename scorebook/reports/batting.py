"""Batting reports: leaderboards, scorecards, recent form, milestones and survival curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    bat_runs,
    is_dismissal,
    is_wicket,
    parse_match_date,
    strike_rate,
)
from scorebook.functions.values import or_blank, or_zero, sum_columns
from scorebook.ingest.lookup import alias_player_columns
from scorebook.operators.ordering import order_groups, top_n_per_group
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import salted_join
from scorebook.reports.fixtures import key_by_inning_id, key_by_match_id

MILESTONES = (50, 100)
FORM_MATCHES = 5
FORM_DAYS = 365


def batting_totals(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `balls` and `runs` by non-null `batter_id` and any additional `group_cols`."""
    grouped = deliveries.where(F.col("batter_id").isNotNull()).groupBy(
        "batter_id", *group_cols
    )
    return grouped.agg(F.count("*").alias("balls"), F.sum(bat_runs()).alias("runs"))


def top_strike_rates(
    players: DataFrame,
    match_info: DataFrame,
    innings: DataFrame,
    deliveries: DataFrame,
    season: str,
    limit: int = 10,
) -> DataFrame:
    """Return the highest strike rates in a season, with no minimum number of balls faced.

    Ties are broken by ascending name. A player whose runs are all null has a null strike rate and
    ranks last.
    """
    matches = key_by_match_id(match_info).where(F.col("season") == str(season))
    inning_ids = (
        key_by_inning_id(innings)
        .join(matches, "match_id", "left_semi")
        .select("inning_id")
    )
    by_batter = deliveries.join(inning_ids, "inning_id", "left_semi").groupBy(
        "batter_id"
    )
    rates = by_batter.agg(
        strike_rate(F.sum("runs_batter"), F.count("*")).alias("strike_rate")
    )
    with_names = rates.join(
        alias_player_columns(players, "batter_id", "player_name"), "batter_id"
    )
    leaders = with_names.orderBy(F.desc("strike_rate"), "player_name").limit(limit)
    return leaders.select("player_name", "strike_rate")


def season_leaders(
    players: DataFrame,
    deliveries: DataFrame,
    match_info: DataFrame,
    min_balls: int = 30,
    limit: int = 10,
) -> DataFrame:
    """Return strike-rate leaders per season and gender, requiring `min_balls` within that group."""
    group_cols = ["season", "gender"]
    matches = key_by_match_id(match_info).select("match_id", *map(or_blank, group_cols))
    match_totals = batting_totals(deliveries, "match_id").join(matches, "match_id")
    totals = match_totals.groupBy(*group_cols, "batter_id").agg(
        *sum_columns("balls", "runs")
    )
    qualified = totals.where(F.col("balls") >= min_balls).withColumn(
        "strike_rate", strike_rate()
    )
    with_names = qualified.join(
        alias_player_columns(players, "batter_id", "player_name"), "batter_id"
    )
    leaders = top_n_per_group(
        with_names, group_cols, [F.desc("strike_rate"), "player_name"], limit, "place"
    )
    return leaders.select(
        *group_cols, "place", "player_name", "balls", "runs", "strike_rate"
    )


def batting_scorecards(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per innings and batter, including non-strikers, with the batting order."""
    exploded_ends = F.posexplode(F.array("batter_id", "non_striker_id")).alias(
        "end", "player_id"
    )
    player_balls = deliveries.select(
        "inning_id", "id", bat_runs().alias("scored"), exploded_ends
    )
    player_balls = player_balls.where(F.col("player_id").isNotNull())
    is_striker = F.col("end") == 0
    runs_scored = F.col("scored")
    stats = player_balls.groupBy("inning_id", "player_id").agg(
        F.min("id").alias("came_in"),
        F.min(F.when(is_striker, F.col("id"))).alias("first_faced"),
        F.count_if(is_striker).alias("balls"),
        F.sum(F.when(is_striker, runs_scored).otherwise(0)).alias("runs"),
        F.count_if(is_striker & (runs_scored == 4)).alias("fours"),
        F.count_if(is_striker & (runs_scored == 6)).alias("sixes"),
    )
    # When two players first appear on the same delivery, the striker sorts first.
    order_cols = ["came_in", F.asc_nulls_last("first_faced")]
    stats = order_groups(
        stats, ["inning_id"], order_cols, sized_by=deliveries
    ).numbered("batting_order")

    dismissals = deliveries.where(is_wicket()).withColumnRenamed(
        "player_out", "player_id"
    )
    dismissals = dismissals.groupBy("inning_id", "player_id").agg(
        F.max_by(or_blank(F.col("wicket_kind")), "id").alias("how_out")
    )
    scorecards = materialize(
        stats.rows.join(dismissals, ["inning_id", "player_id"], "left")
    )
    player_names = alias_player_columns(players, "player_id", "name")
    return salted_join(
        scorecards, player_names, "player_id", "left", spread_by="inning_id"
    ).select(
        "inning_id",
        "player_id",
        "name",
        F.col("batting_order").cast("int"),
        "balls",
        "runs",
        "fours",
        "sixes",
        strike_rate().alias("strike_rate"),
        F.coalesce("how_out", F.lit("not out")).alias("how_out"),
    )


def recent_form(deliveries: DataFrame, match_info: DataFrame) -> DataFrame:
    """Return each batter's form before each dated match, using only matches on earlier days."""
    dates = (
        key_by_match_id(match_info)
        .select("match_id", F.unix_date(parse_match_date()).alias("day"))
        .dropna()
    )
    match_totals = materialize(
        batting_totals(deliveries, "match_id").join(dates, "match_id")
    )
    running_totals = (
        order_groups(match_totals, ["batter_id"], ["day", "match_id"])
        .running_sum(played=F.lit(1), all_runs="runs", all_balls="balls")
        .lag(FORM_MATCHES, older_runs="all_runs", older_balls="all_balls")
    )
    recent_rate = strike_rate(
        F.col("all_runs") - or_zero("older_runs"),
        F.col("all_balls") - or_zero("older_balls"),
    )

    # Pre-match form is the form at the end of the last day played. Aggregating to one row per day
    # bounds each window partition by the number of dates, however many matches share a batter ID.
    batter_day_keys = ["batter_id", "day"]
    daily_stats = running_totals.rows.groupBy(batter_day_keys).agg(
        F.max("played").alias("played"),
        F.max_by(recent_rate, "played").alias("recent_rate"),
        F.sum("runs").alias("runs"),
    )
    day_window = Window.partitionBy("batter_id").orderBy("day")
    form = daily_stats.select(
        *batter_day_keys,
        F.lag("played", default=0).over(day_window).alias("earlier_matches"),
        F.lag("recent_rate").over(day_window).alias("last5_strike_rate"),
        or_zero(F.sum("runs").over(day_window.rangeBetween(-FORM_DAYS, -1))).alias(
            "runs_365d"
        ),
        (F.col("day") - F.lag("day").over(day_window)).alias("days_since"),
    )
    return match_totals.join(form.hint("merge"), batter_day_keys).select(
        "batter_id",
        "match_id",
        "balls",
        "runs",
        "earlier_matches",
        "last5_strike_rate",
        "runs_365d",
        "days_since",
    )


def milestones(deliveries: DataFrame, match_info: DataFrame) -> DataFrame:
    """Return every fifty and hundred, ranked by balls taken within its format."""
    key_cols = ["inning_id", "batter_id"]
    # Few batter innings can reach a milestone, so filter to those before sorting deliveries.
    scoring_shots = deliveries.where(F.col("runs_batter") > 0)
    candidates = batting_totals(scoring_shots, "inning_id").where(
        F.col("runs") >= min(MILESTONES)
    )
    balls = deliveries.join(
        materialize(candidates.select(key_cols)), key_cols, "left_semi"
    )
    running_totals = order_groups(balls, key_cols, ["id"]).running_sum(
        total=bat_runs(), balls_taken=F.lit(1)
    )
    exploded = running_totals.rows.withColumn(
        "milestone", F.explode(F.lit(list(MILESTONES)))
    )
    reached = exploded.where(F.col("total") >= F.col("milestone")).groupBy(
        *key_cols, "milestone"
    )
    reached = reached.agg(
        F.min("id").alias("ball_id"),
        F.min("balls_taken").alias("balls_taken"),
        F.min_by("match_id", "id").alias("match_id"),
    )
    formats = key_by_match_id(match_info).select("match_id", "match_type")
    reached = materialize(
        reached.join(formats, "match_id", "left").fillna("", "match_type")
    )

    # Rank from counts per `balls_taken` to avoid shuffling all of a format's rows to one task.
    rank_keys = ["match_type", "milestone", "balls_taken"]
    rank_window = Window.partitionBy("match_type", "milestone").orderBy("balls_taken")
    faster_count = F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        reached.groupBy(rank_keys)
        .count()
        .select(*rank_keys, (faster_count + 1).alias("speed_rank"))
    )
    return salted_join(reached, ranks, rank_keys, spread_by="ball_id").select(
        *key_cols, "milestone", "ball_id", "balls_taken", "match_type", "speed_rank"
    )


def survival_curves(deliveries: DataFrame, match_info: DataFrame) -> DataFrame:
    """Estimate the probability that a batter passes each observed score, by format and gender.

    Uses the Kaplan-Meier estimator. Not-out innings are right-censored: they count as at risk up to
    their final score but not as failures, so they do not bias the curve downward. Every batter who
    came to the crease is included, even if they never faced a ball.
    """
    dismissed_id = F.when(is_dismissal(), F.col("player_out"))
    roles = F.posexplode(F.array("batter_id", "non_striker_id", dismissed_id)).alias(
        "role", "player_id"
    )
    player_balls = deliveries.select(
        "inning_id", "match_id", bat_runs().alias("scored"), roles
    )
    batter_innings = player_balls.dropna(subset="player_id").groupBy(
        "inning_id", "match_id", "player_id"
    )
    batter_innings = batter_innings.agg(
        F.sum(F.when(F.col("role") == 0, F.col("scored")).otherwise(0)).alias("runs"),
        F.bool_or(F.col("role") == 2).alias("out"),
    )
    group_cols = ["match_type", "gender"]
    formats = key_by_match_id(match_info).select("match_id", *map(or_blank, group_cols))
    score_counts = batter_innings.join(formats, "match_id").groupBy(*group_cols, "runs")
    score_counts = score_counts.agg(
        F.count("*").alias("ended"), F.count_if("out").alias("dismissed")
    )

    score_window = Window.partitionBy(group_cols)
    at_risk = F.sum("ended").over(score_window.orderBy(F.desc("runs")))
    survival_prob = F.product(1 - F.col("dismissed") / F.col("at_risk"))
    return score_counts.withColumn("at_risk", at_risk).select(
        *group_cols,
        F.col("runs").alias("score"),
        "at_risk",
        "dismissed",
        survival_prob.over(score_window.orderBy("runs")).alias("survival"),
    )
