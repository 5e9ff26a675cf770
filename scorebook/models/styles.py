"""Similarity search and clustering of batters by scoring profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import bat_runs
from scorebook.models.training import with_features
from scorebook.operators.neighbours import find_nearest_neighbours
from scorebook.operators.parallel import run_concurrently
from scorebook.operators.scratch import materialize, materialize_with_count
from scorebook.warehouse.store import TableStore

SHARE_COLUMNS = ("dot_share", "running_share", "four_share", "six_share")
MIN_BALLS = 60

NUM_STYLES = 4
KMEANS_RESTARTS = 3
PROFILES_PER_TASK = 20_000


def build_scoring_profiles(
    deliveries: DataFrame, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Return the shares of balls scoring 0, 1 to 3, 4 and 6 per batter with at least `min_balls`."""
    runs = bat_runs()
    conditions = (runs == 0, runs.between(1, 3), runs == 4, runs == 6)
    profiles = deliveries.where(F.col("batter_id").isNotNull()).groupBy("batter_id")
    profiles = profiles.agg(
        F.count("*").alias("balls"),
        *(
            (F.count_if(condition) / F.count("*")).alias(share)
            for share, condition in zip(SHARE_COLUMNS, conditions)
        ),
    )
    return profiles.where(F.col("balls") >= min_balls)


def find_similar_batters(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each batter's `k` nearest neighbours by Euclidean distance between profiles."""
    points = profiles.select(
        F.col("batter_id").alias("id"), F.array(*SHARE_COLUMNS).alias("point")
    )
    # The shares sum to almost 1, so the fourth dimension is nearly redundant for the grid.
    neighbours = find_nearest_neighbours(
        materialize(points), k, grid_dimensions=len(SHARE_COLUMNS) - 1
    )
    return neighbours.withColumnRenamed("id", "batter_id")


def cluster_styles(
    profiles: DataFrame, store: TableStore, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Add a k-means cluster label, `style`, numbered from 1 by ascending share of sixes.

    The centroid of each style is published to the store as `style_centres`.
    """
    clustered = materialize(_assign_clusters(profiles, num_styles))
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("batters"),
        *(F.avg(share).alias(share) for share in SHARE_COLUMNS),
    )
    sorted_clusters = [
        row.cluster
        for row in centroids.orderBy(*reversed(SHARE_COLUMNS)).take(num_styles)
    ]
    style = F.array_position(
        F.lit(sorted_clusters).cast("array<int>"), F.col("cluster")
    ).cast("int")
    store.publish(
        style_centres=centroids.select(style.alias("style"), "batters", *SHARE_COLUMNS)
    )
    return clustered.withColumn("style", style).drop("cluster")


def _assign_clusters(profiles: DataFrame, num_styles: int) -> DataFrame:
    profiles, num_profiles = materialize_with_count(profiles)
    if num_profiles == 0:
        return profiles.withColumn("cluster", F.lit(0))
    points = with_features(profiles, [F.col(share) for share in SHARE_COLUMNS])
    # K-means initialization depends on partitioning and row order, so make both deterministic.
    partitioned = points.repartition(num_profiles // PROFILES_PER_TASK + 2, "batter_id")
    partitioned = partitioned.sortWithinPartitions("batter_id")

    def fit_kmeans(seed: int) -> tuple:
        kmeans = KMeans(
            k=num_styles,
            seed=seed,
            initSteps=num_styles,
            maxIter=100,
            predictionCol="cluster",
        )
        model = kmeans.fit(partitioned)
        num_empty_clusters = num_styles - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, round(model.summary.trainingCost, 9), seed, model

    fit_tasks = [lambda seed=seed: fit_kmeans(seed) for seed in range(KMEANS_RESTARTS)]
    *_, best_model = min(run_concurrently(profiles.sparkSession, fit_tasks))
    return best_model.transform(points).drop("features")
