"""Innings reports: totals, over summaries, the ball-by-ball scoreboard and partnerships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    overs_to_balls,
    is_legal_ball,
    is_wicket,
    run_rate,
    team_runs,
)
from scorebook.functions.values import is_non_empty, or_zero, sum_columns
from scorebook.operators.ordering import OrderedGroups, order_groups
from scorebook.operators.scratch import materialize, materialize_with_count
from scorebook.reports.fixtures import (
    key_by_inning_id,
    key_by_match_id,
    get_opening_innings,
)
from scorebook.schemas import EXTRA_KINDS

RECENT_BALLS = 12
BATTER_ID_COLUMNS = ("batter_id", "non_striker_id")
SCORE_COLUMNS = ("runs", "wickets", *EXTRA_KINDS, "legal_balls")


def innings_scores(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs, wickets, extras and legal balls for each `inning_id` that has deliveries."""
    return deliveries.groupBy("inning_id").agg(
        F.sum(team_runs()).alias("runs"),
        F.sum("wicket").alias("wickets"),
        *sum_columns(*EXTRA_KINDS),
        F.count_if(is_legal_ball()).alias("legal_balls"),
    )


def get_first_two_innings(innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each match's `first` and `second` innings as structs of team, target and score."""
    scored_innings = _with_scores(get_opening_innings(innings, 2), deliveries)
    summary = F.struct("team", "target_runs", "runs", "wickets", "legal_balls")
    return scored_innings.groupBy("match_id").agg(
        F.max(F.when(F.col("innings_no") == 1, summary)).alias("first"),
        F.max(F.when(F.col("innings_no") == 2, summary)).alias("second"),
    )


def with_running_score(
    deliveries: DataFrame, only: DataFrame | None = None
) -> OrderedGroups:
    """Add `score`, `wickets_down` and `legal_balls` as running totals within each innings.

    If given, `only` is joined on `inning_id`, which filters to its innings and adds its columns.
    """
    # Materialize `only` so Spark knows its size and broadcasts it if small, never the deliveries.
    balls = (
        deliveries if only is None else deliveries.join(materialize(only), "inning_id")
    )
    return order_groups(balls, ["inning_id"], ["id"], sized_by=deliveries).running_sum(
        score=team_runs(), wickets_down="wicket", legal_balls=is_legal_ball()
    )


def innings_totals(innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the totals for every innings; `target_reached` is null outside a chase."""
    numbered = order_groups(
        key_by_inning_id(innings), ["match_id"], ["inning_id"]
    ).numbered("innings_no")
    target = F.col("target_runs")
    return _with_scores(numbered.rows, deliveries).select(
        "inning_id",
        "match_id",
        "team",
        F.col("innings_no").cast("int"),
        *SCORE_COLUMNS,
        run_rate("runs", "legal_balls").alias("run_rate"),
        F.when(target > 0, F.col("runs") >= target).alias("target_reached"),
    )


def get_chases(innings: DataFrame) -> DataFrame:
    """Return the innings that have a target, adding the number of balls allowed as `allotment`."""
    has_target = (F.col("target_runs") > 0) & (F.col("target_overs") > 0)
    return (
        key_by_inning_id(innings)
        .where(has_target)
        .withColumn("allotment", overs_to_balls("target_overs"))
    )


def with_chase_state(balls: DataFrame) -> DataFrame:
    """Add `runs_needed` and `balls_left` to deliveries with running score and target columns."""
    remaining = {
        "runs_needed": F.col("target_runs") - F.col("score"),
        "balls_left": F.col("allotment") - F.col("legal_balls"),
    }
    return balls.withColumns(
        {
            name: F.when(value < 0, 0).otherwise(value)
            for name, value in remaining.items()
        }
    )


def scoreboard(deliveries: DataFrame, innings: DataFrame) -> DataFrame:
    """Return the scoreboard after every ball. The last three columns are null outside a chase."""
    balls = with_running_score(deliveries).lag(RECENT_BALLS, earlier_score="score").rows
    targets = get_chases(innings).select("inning_id", "target_runs", "allotment")
    return with_chase_state(balls.join(targets, "inning_id", "left")).select(
        "id",
        "inning_id",
        "score",
        "wickets_down",
        "legal_balls",
        (F.col("score") - or_zero("earlier_score")).alias("recent_runs"),
        "runs_needed",
        "balls_left",
        run_rate("runs_needed", "balls_left").alias("required_rate"),
    )


def over_summaries(deliveries: DataFrame) -> DataFrame:
    """Aggregate each over of each innings and add the cumulative score at the end of the over.

    A ball with a null `over` is assigned to the most recently started over, or to over 0 if none.
    """
    over = F.col("over")
    total_columns = ("legal_balls", "runs", "extras", "wickets")
    null_over_id = F.when(over.isNull(), F.col("id")).alias("stray")
    partial_totals = deliveries.groupBy("inning_id", over, null_over_id).agg(
        F.min("id").alias("first_id"),
        F.count_if(is_legal_ball()).alias("legal_balls"),
        F.sum(team_runs()).alias("runs"),
        F.sum("runs_extra").alias("extras"),
        F.sum("wicket").alias("wickets"),
    )
    partial_totals = materialize(partial_totals)
    over_start = F.when(over.isNotNull(), F.struct("first_id", over))
    forward_filled = (
        order_groups(partial_totals, ["inning_id"], ["first_id"])
        .running_max(current=over_start)
        .rows
    )
    overs = forward_filled.groupBy(
        "inning_id", or_zero(F.col("current.over")).alias("over")
    )
    ordered = order_groups(
        overs.agg(*sum_columns(*total_columns)),
        ["inning_id"],
        ["over"],
        sized_by=partial_totals,
    )
    return ordered.running_sum(score="runs", wickets_down="wickets").rows


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Return each innings' partnerships. Any wicket ends a partnership and is counted in it.

    The two players are taken from the partnership's first ball, with the lower ID first.

    A pair nearly always has one partnership per innings, so deliveries are pre-aggregated by pair
    before the shuffle. Only ambiguous innings, such as when a batter is replaced by another with
    the same name, fall back to a ball-by-ball sort.
    """
    balls = deliveries.select(
        "inning_id", "id", *BATTER_ID_COLUMNS, "runs_total", "wicket"
    )
    partnership_totals = materialize(
        _aggregate_partnerships(
            _aggregate_segments_by_pair(balls),
            F.bool_or("is_doubted").alias("is_doubted"),
        )
    )
    # Materialize the IDs so Spark knows their size and broadcasts them only if they are small.
    ambiguous_innings, ambiguous_count = materialize_with_count(
        partnership_totals.where("is_doubted")
        .selectExpr("inning_id AS doubted_id")
        .distinct()
    )
    partnership_totals = partnership_totals.drop("is_doubted")
    if not ambiguous_count:
        return partnership_totals
    join_condition = F.col("inning_id").eqNullSafe(F.col("doubted_id"))
    recomputed = _aggregate_segments_by_ball(
        materialize(balls.join(ambiguous_innings, join_condition, "left_semi"))
    )
    return partnership_totals.join(
        ambiguous_innings, join_condition, "left_anti"
    ).unionByName(_aggregate_partnerships(recomputed))


def get_decided_first_innings(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return the first innings of limited-overs matches with a winner, joined to `match_info`."""
    matches = key_by_match_id(match_info).where(
        (F.col("overs") > 0) & is_non_empty("winner")
    )
    return get_opening_innings(innings).join(matches, "match_id")


def _with_scores(innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    return innings.join(innings_scores(deliveries), "inning_id", "left").fillna(
        0, SCORE_COLUMNS
    )


def _batting_pair() -> tuple[Column, Column]:
    has_both_ids = F.col("batter_id").isNotNull() & F.col("non_striker_id").isNotNull()
    higher_id = F.when(has_both_ids, F.greatest(*BATTER_ID_COLUMNS))
    return F.least(*BATTER_ID_COLUMNS).alias("player_a"), higher_id.alias("player_b")


def _aggregate_segments_by_pair(balls: DataFrame) -> DataFrame:
    """Aggregate deliveries by batting pair, flagging ambiguous rows with `is_doubted`.

    The result matches `_aggregate_segments_by_ball` for every innings with no flagged rows.
    """
    non_wicket_id = F.when(~is_wicket(), F.col("id"))
    wicket_id = F.max(F.when(is_wicket(), F.col("id")))
    continues_after_wicket = F.max(non_wicket_id) >= wicket_id
    # Detect a second wicket, or a ball whose position or outcome is null.
    has_irregular_balls = F.count("*") > F.count(
        non_wicket_id
    ) + wicket_id.isNotNull().cast("int")
    pairs = balls.groupBy("inning_id", *_batting_pair()).agg(
        F.min("id").alias("first_id"),
        F.greatest(F.max(non_wicket_id), wicket_id).alias("last_id"),
        F.count("*").alias("balls"),
        F.sum(team_runs()).alias("runs"),
        wicket_id.isNull().alias("unbroken"),
        (continues_after_wicket | has_irregular_balls).alias("is_doubted"),
    )
    ends_in_wicket = ~F.col("unbroken")
    ordered = (
        order_groups(materialize(pairs), ["inning_id"], ["last_id", "unbroken"])
        .lag(wicket_before=F.when(ends_in_wicket, F.col("last_id")))
        .running_max(latest_wicket="wicket_before")
        .running_sum(score="runs", fallen=ends_in_wicket)
    )
    spans_wicket = F.col("first_id") <= F.col("latest_wicket")
    return ordered.rows.withColumns(
        {
            "stand_no": _partnership_number(ends_in_wicket),
            "is_doubted": F.col("is_doubted") | spans_wicket,
        }
    )


def _aggregate_segments_by_ball(balls: DataFrame) -> DataFrame:
    """Return totals per partnership and batting pair, with the score after the pair's last ball."""
    ordered = order_groups(balls, ["inning_id"], ["id"])
    running_totals = ordered.running_sum(score=team_runs(), fallen=is_wicket()).rows
    # Aggregates over strings are slow, so reduce the deliveries with numeric aggregates first.
    return running_totals.groupBy(
        "inning_id",
        _partnership_number(is_wicket()).alias("stand_no"),
        *_batting_pair(),
    ).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("balls"),
        F.sum(team_runs()).alias("runs"),
        F.max_by("score", "id").alias("score"),
        F.bool_and(~is_wicket()).alias("unbroken"),
    )


def _partnership_number(ends_in_wicket: Column) -> Column:
    return (F.col("fallen") - ends_in_wicket.cast("int") + 1).cast("int")


def _aggregate_partnerships(
    segments: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    return segments.groupBy("inning_id", "stand_no").agg(
        F.min_by("player_a", "first_id").alias("player_a"),
        F.min_by("player_b", "first_id").alias("player_b"),
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
        F.max_by("score", "last_id").alias("score_at_end"),
        F.bool_and("unbroken").alias("unbroken"),
        *extra_aggregates,
    )
