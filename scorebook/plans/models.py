"""Rating, clustering and forecasting jobs."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.models import (
    effects,
    elo,
    forecasts,
    intervals,
    namesakes,
    outcomes,
    resources,
    simulation,
    styles,
)
from scorebook.models.training import HELD_OUT_FROM
from scorebook.plans.defaults import resolve_output_folder, get_output_store
from scorebook.warehouse.store import open_tables


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's monthly Elo rating."""
    tables = open_tables(spark, data_dir)
    return elo.compute_elo_ratings(tables.match_info, tables.innings)


def opponent_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting and bowling rates adjusted for opponent strength."""
    return effects.compute_adjusted_rates(open_tables(spark, data_dir).deliveries)


def strike_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% confidence interval for each batter's strike rate."""
    return intervals.compute_strike_rate_intervals(
        open_tables(spark, data_dir).deliveries
    )


def similar_batters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each batter's nearest neighbors by scoring profile."""
    profiles_df = styles.build_scoring_profiles(open_tables(spark, data_dir).deliveries)
    return styles.find_similar_batters(profiles_df, count)


def batter_style_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster batters into four scoring styles and write the centroids."""
    profiles_df = styles.build_scoring_profiles(open_tables(spark, data_dir).deliveries)
    return styles.cluster_styles(profiles_df, get_output_store(spark, out_dir))


def namesake_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate players who share a name, using teams, dates and co-occurring players."""
    return namesakes.disambiguate_namesakes(open_tables(spark, data_dir))


def chase_win_probability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train a ball-by-ball chase win probability model and score matches on or after `cutoff`."""
    tables = open_tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    return forecasts.predict_chase_win_probability(
        tables.match_info, tables.innings, tables.deliveries, output_folder, cutoff
    )


def match_winner_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train a pre-match winner model and score matches on or after `cutoff`."""
    tables = open_tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    return forecasts.predict_match_winner(
        tables.match_info, tables.innings, output_folder, cutoff
    )


def innings_total_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train a model to predict first-innings totals at halfway and score matches on or after `cutoff`."""
    tables = open_tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    return forecasts.predict_innings_total(
        tables.match_info, tables.innings, tables.deliveries, output_folder, cutoff
    )


def ball_outcome_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train a model of delivery outcome probabilities and score matches on or after `cutoff`."""
    tables = open_tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    return outcomes.predict_ball_outcomes(
        tables.deliveries, tables.match_info, output_folder, cutoff
    )


def unseen_matchup_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HELD_OUT_FROM,
) -> DataFrame:
    """Predict strike rates for batter-bowler pairs who first met on or after `cutoff`."""
    tables = open_tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    return effects.forecast_new_matchups(
        tables.deliveries, tables.match_info, output_folder, cutoff
    )


def revised_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write a scoring resource table, then revise each chase's target to where play stopped."""
    tables = open_tables(spark, data_dir)
    version = get_output_store(spark, out_dir).publish(
        resources=resources.fit_resource_table(tables)
    )
    return resources.compute_revised_targets(tables, version.read("resources"))


def match_simulation(
    spark: SparkSession, data_dir: str, trials: int = simulation.TRIALS, seed: int = 0
) -> DataFrame:
    """Simulate every team pairing to estimate expected totals and win probabilities."""
    return simulation.simulate_pairings(open_tables(spark, data_dir), trials, seed)
