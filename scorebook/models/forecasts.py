"""Match and innings forecasts.

Each forecast trains on the matches before `held_out_from`, saves its model in `model_dir`, and
returns predictions for the held-out matches alongside the actual outcomes.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
    is_legal_ball,
    team_runs,
)
from scorebook.functions.values import is_non_empty, or_blank
from scorebook.models.training import (
    HELD_OUT_FROM,
    mark_held_out_matches,
    fit_and_save,
    fit_classifier,
    with_probabilities,
    with_features,
)
from scorebook.operators.scratch import materialize
from scorebook.reports.fixtures import get_decided_matches
from scorebook.reports.innings import (
    get_chases,
    get_decided_first_innings,
    with_running_score,
    with_chase_state,
)

# Smoothing pseudo-count added to both the wins and the losses of each team.
PRIOR_RESULTS = 3


def predict_chase_win_probability(
    match_info: DataFrame,
    innings: DataFrame,
    deliveries: DataFrame,
    model_dir: str,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Predict the chasing team's win probability after each ball from runs, balls and wickets left."""
    matches = mark_held_out_matches(match_info, held_out_from).where(
        is_non_empty("winner")
    )
    chases = get_chases(innings).where(is_non_empty("team")).join(matches, "match_id")
    won = (F.col("winner") == F.col("team")).cast("int").alias("won")
    chases = chases.select("inning_id", "target_runs", "allotment", "held_out", won)
    balls = with_chase_state(with_running_score(deliveries, only=chases).rows)
    state_cols = ["runs_needed", "balls_left", "wickets_down", "score", "legal_balls"]
    balls = materialize(
        balls.select("id", "inning_id", "held_out", "won", *state_cols).fillna(
            0, state_cols
        )
    )

    runs_needed = F.col("runs_needed")
    balls_left = F.col("balls_left")
    wickets_left = F.greatest(WICKETS_PER_INNINGS - F.col("wickets_down"), F.lit(0))
    # The standard deviation of the remaining runs grows with the square root of the balls left, so
    # a lead or a deficit is normalized by that scale.
    scale = F.sqrt(balls_left + BALLS_PER_OVER)
    smoothed_rate = (F.col("score") + 30) / (F.col("legal_balls") + 30)
    features = [
        runs_needed / scale,
        balls_left / scale,
        F.sqrt(wickets_left) * balls_left / scale,
        smoothed_rate * balls_left / scale,
        F.log1p(runs_needed),
        F.log1p(balls_left),
        F.log1p(wickets_left),
    ]
    model = fit_classifier(
        balls.where(~F.col("held_out")), features, F.col("won"), 2, model_dir
    )
    scored = with_probabilities(model, balls.where("held_out"), features)
    return scored.select(
        "id", "inning_id", "won", F.col("chances")[1].alias("win_probability")
    )


def predict_match_winner(
    match_info: DataFrame,
    innings: DataFrame,
    model_dir: str,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Predict `team_a`'s win probability from the toss and both teams' results on earlier days."""
    matches = mark_held_out_matches(
        get_decided_matches(match_info, innings), held_out_from
    )
    pre_match_cols = [or_blank("gender"), "date", "team_a", "team_b", "toss_winner"]
    matches = materialize(
        matches.select("match_id", *pre_match_cols, "a_won", "held_out")
    )
    strengths = _compute_pre_match_strength(matches)
    for side in ("a", "b"):
        side_strengths = strengths.toDF(
            "gender", f"team_{side}", "date", f"strength_{side}"
        )
        matches = matches.join(side_strengths, ["gender", f"team_{side}", "date"])

    toss_winner = F.col("toss_winner")
    features = [
        F.col("strength_a") - F.col("strength_b"),
        F.when(toss_winner == F.col("team_a"), 1)
        .when(toss_winner == F.col("team_b"), -1)
        .otherwise(0),
    ]
    # Fit without an intercept, since `team_a` is assigned only by alphabetical order.
    model = fit_classifier(
        matches.where(~F.col("held_out")),
        features,
        F.col("a_won"),
        2,
        model_dir,
        fitIntercept=False,
    )
    return with_probabilities(model, matches.where("held_out"), features).select(
        "match_id",
        "team_a",
        "team_b",
        "a_won",
        F.col("chances")[1].alias("a_probability"),
    )


def predict_innings_total(
    match_info: DataFrame,
    innings: DataFrame,
    deliveries: DataFrame,
    model_dir: str,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Predict a first-innings total from the runs and wickets after half of the scheduled balls."""
    first_innings = mark_held_out_matches(
        get_decided_first_innings(match_info, innings), held_out_from
    )
    halfway_balls = (F.col("overs").cast("bigint") * (BALLS_PER_OVER // 2)).alias(
        "half"
    )
    first_innings = first_innings.select("inning_id", halfway_balls, "held_out")
    balls = with_running_score(deliveries, only=first_innings).rows
    at_halfway = is_legal_ball() & (F.col("legal_balls") == F.col("half"))
    halfway_states = balls.groupBy(first_innings.columns).agg(
        F.max(F.when(at_halfway, F.col("score"))).alias("halfway_runs"),
        F.max(F.when(at_halfway, F.col("wickets_down"))).alias("wickets_down"),
        F.sum(team_runs()).alias("final_runs"),
    )
    halfway_states = materialize(
        halfway_states.where(F.col("halfway_runs").isNotNull())
    )

    # Normalize to runs per ball so that one model can train on all formats.
    halfway_runs = F.col("halfway_runs")
    halfway_balls = F.col("half")
    wicket_share = F.col("wickets_down") / WICKETS_PER_INNINGS
    features = [
        halfway_runs / halfway_balls,
        wicket_share,
        wicket_share * wicket_share,
        F.log(halfway_balls),
    ]
    second_half_rate = (F.col("final_runs") - halfway_runs) / halfway_balls
    examples = with_features(halfway_states, features).withColumn(
        "label", second_half_rate
    )
    train_df = examples.where(~F.col("held_out"))
    scored = examples.where("held_out")
    if train_df.isEmpty():
        scored = scored.withColumn("prediction", halfway_runs / halfway_balls)
    else:
        scored = fit_and_save(
            LinearRegression(regParam=1e-3), train_df, model_dir
        ).transform(scored)
    forecast = halfway_runs + F.greatest("prediction", F.lit(0.0)) * halfway_balls
    return scored.select(
        "inning_id", "halfway_runs", "final_runs", forecast.alias("forecast")
    )


def _compute_pre_match_strength(matches: DataFrame) -> DataFrame:
    """Return the smoothed log odds of each team's wins to losses before each of its match days."""
    both_sides = F.array(
        F.struct(F.col("team_a").alias("team"), F.col("a_won").alias("won")),
        F.struct(F.col("team_b").alias("team"), (1 - F.col("a_won")).alias("won")),
    )
    daily_results = matches.select("gender", "date", F.inline(both_sides)).groupBy(
        "gender", "team", "date"
    )
    daily_results = daily_results.agg(
        F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses")
    )
    daily_window = Window.partitionBy("gender", "team").orderBy("date")
    wins, losses = (
        F.sum(col_name).over(daily_window) - F.col(col_name) + PRIOR_RESULTS
        for col_name in ("wins", "losses")
    )
    return daily_results.select(
        "gender", "team", "date", F.log(wins / losses).alias("strength")
    )
