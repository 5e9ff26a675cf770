"""Outcome probabilities for the next ball."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import bat_runs, has_both_players, is_wicket
from scorebook.functions.values import or_zero, sum_columns
from scorebook.models.training import (
    HELD_OUT_FROM,
    mark_held_out_matches,
    fit_classifier,
    with_probabilities,
)
from scorebook.operators.parts import look_up_all
from scorebook.operators.scratch import materialize
from scorebook.warehouse.store import TableStore

OUTCOMES = ("dot", "runs", "boundary", "wicket")
ROLES = ("batter", "bowler")

# Weight, in balls, of the prior that smooths each player's rates towards the global average.
PRIOR_BALLS = 100
FOLDS = 5
ALL_FOLDS = -1


def predict_ball_outcomes(
    deliveries: DataFrame,
    match_info: DataFrame,
    model_dir: str,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Return each held-out ball's `outcome` and predicted `p_dot`, `p_runs`, `p_boundary`, `p_wicket`.

    A multinomial regression uses the stage of the innings and target encodings of the batter and
    the bowler: each player's rate of each outcome relative to the average. Players are therefore
    rows in a lookup table rather than coefficients, so the model size does not grow with their
    number. The encodings and the model are fitted on the earlier matches, saved in `model_dir` and
    reloaded for scoring.
    """
    matches = mark_held_out_matches(match_info, held_out_from)
    fold = F.when(F.col("held_out"), ALL_FOLDS).otherwise(
        F.pmod(F.hash("match_id"), F.lit(FOLDS))
    )
    balls = deliveries.where(has_both_players()).join(matches, "match_id")
    balls = balls.withColumns({"fold": fold, "kind": _outcome_label()})
    balls = materialize(
        balls.select(
            "id", "match_id", "batter_id", "bowler_id", "over", "overs", "fold", "kind"
        )
    )
    train_df = balls.where(F.col("fold") != ALL_FOLDS)
    store = TableStore(deliveries.sparkSession, model_dir)
    encodings = store.publish(leanings=_compute_target_encodings(train_df)).read(
        "leanings"
    )

    features = _build_features()
    model = fit_classifier(
        _join_target_encodings(train_df, encodings),
        features,
        F.col("kind"),
        len(OUTCOMES),
        model_dir,
    )
    held_out_df = _join_target_encodings(
        balls.where(F.col("fold") == ALL_FOLDS), encodings
    )
    return with_probabilities(model, held_out_df, features).select(
        "id",
        F.lit(list(OUTCOMES))[F.col("kind")].alias("outcome"),
        *(
            F.col("chances")[label].alias(f"p_{name}")
            for label, name in enumerate(OUTCOMES)
        ),
    )


def _outcome_label() -> Column:
    return (
        F.when(is_wicket(), OUTCOMES.index("wicket"))
        .when(bat_runs() >= 4, OUTCOMES.index("boundary"))
        .when(bat_runs() > 0, OUTCOMES.index("runs"))
        .otherwise(OUTCOMES.index("dot"))
    )


def _compute_target_encodings(train_df: DataFrame) -> DataFrame:
    """Return the log ratio of player to global outcome rates, per role, player and fold.

    Encodings are out-of-fold: each fold's row excludes that fold's matches to avoid target leakage.
    """
    players_by_role = F.create_map(
        *(item for role in ROLES for item in (F.lit(role), f"{role}_id"))
    )
    key_cols = ["role", "player_id", "fold"]
    count_aggs = (
        F.count_if(F.col("kind") == label).alias(name)
        for label, name in enumerate(OUTCOMES)
    )
    counts = train_df.select(
        "fold", "kind", F.explode(players_by_role).alias("role", "player_id")
    )
    counts = materialize(counts.groupBy(key_cols).agg(*count_aggs))
    global_counts = [
        (total or 0) + 1 for total in counts.agg(*sum_columns(*OUTCOMES)).first()
    ]
    priors = {
        name: total / sum(global_counts) for name, total in zip(OUTCOMES, global_counts)
    }

    other_folds = F.array_remove(F.lit([ALL_FOLDS, *range(FOLDS)]), F.col("fold"))
    out_of_fold = counts.withColumn("fold", F.explode(other_folds)).groupBy(key_cols)
    smoothed_balls = sum(map(F.sum, OUTCOMES)) + PRIOR_BALLS
    log_ratios = (
        F.log((F.sum(name) / prior + PRIOR_BALLS) / smoothed_balls)
        for name, prior in priors.items()
    )
    return out_of_fold.agg(F.array(*log_ratios).alias("leaning"))


def _join_target_encodings(balls: DataFrame, encodings: DataFrame) -> DataFrame:
    def build_role_lookup(role: str) -> tuple[DataFrame, list[str]]:
        join_keys = [f"{role}_id", "fold"]
        role_encodings = encodings.where(F.col("role") == role).select(
            "player_id", "fold", "leaning"
        )
        return role_encodings.toDF(*join_keys, f"{role}_leaning"), join_keys

    return look_up_all(
        balls, list(map(build_role_lookup, ROLES)), together="match_id", spread_by="id"
    )


def _build_features() -> list[Column]:
    over, overs = F.col("over"), F.col("overs")
    # Impute the midpoint when the over is unknown or the innings has no overs limit.
    progress = or_zero(F.when(over.between(0, overs), F.try_divide(over, overs) - 0.5))
    innings_features = [
        progress,
        progress < -0.2,
        progress >= 0.3,
        F.when(overs > 0, F.log(overs / 20)).otherwise(0),
        ~F.coalesce(overs > 0, F.lit(False)),
    ]
    labels = range(len(OUTCOMES))
    return innings_features + [
        or_zero(F.col(f"{role}_leaning")[label]) for role in ROLES for label in labels
    ]
