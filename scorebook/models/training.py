"""Shared forecasting helpers: a date-based train/test split, and scoring with saved models only."""

import uuid

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import prevent_inlining, is_non_empty
from scorebook.reports.fixtures import key_by_match_id

HELD_OUT_FROM = "2021-01-01"


def mark_held_out_matches(match_info: DataFrame, held_out_from: str) -> DataFrame:
    """Return the matches that have a date, with `held_out` flagging those excluded from training."""
    dated_matches = key_by_match_id(match_info).where(is_non_empty("date"))
    return dated_matches.withColumn("held_out", F.col("date") >= held_out_from)


def with_features(df: DataFrame, features: list[Column]) -> DataFrame:
    """Add the `features` vector column."""
    # The vector conversion is interpreted, so compute the values separately to keep them in codegen.
    values = prevent_inlining(
        F.array(*(feature.cast("double") for feature in features))
    )
    return df.withColumn("features", values).withColumn(
        "features", array_to_vector("features")
    )


def fit_and_save(estimator: Estimator, train_df: DataFrame, model_dir: str) -> Model:
    """Fit a model, save it under a unique name in `model_dir`, and return the reloaded model."""
    model = estimator.fit(train_df)
    path = f"{model_dir}/model-{uuid.uuid4().hex[:12]}"
    model.save(path)
    return type(model).load(path)


def fit_classifier(
    train_df: DataFrame,
    features: list[Column],
    label: Column,
    num_classes: int,
    model_dir: str,
    **options,
) -> Model:
    """Fit and save a logistic regression of `label` (0 to `num_classes` - 1) on the features.

    One all-zero pseudo-example per class is added, as in Laplace smoothing. This keeps every class
    possible however small the training set is, and gives uniform probabilities when it is empty.
    """
    examples = with_features(train_df, features).select(
        "features", label.alias("label")
    )
    class_labels = train_df.sparkSession.range(num_classes, numPartitions=1)
    pseudo_examples = with_features(class_labels, [F.lit(0)] * len(features)).select(
        "features", "id"
    )
    estimator = LogisticRegression(regParam=1e-4, tol=1e-4, **options)
    return fit_and_save(estimator, examples.union(pseudo_examples), model_dir)


def with_probabilities(
    model: Model, df: DataFrame, features: list[Column]
) -> DataFrame:
    """Add `chances`, the array of class probabilities predicted by a classifier."""
    scored = model.transform(with_features(df, features))
    return scored.select(*df.columns, vector_to_array("probability").alias("chances"))
