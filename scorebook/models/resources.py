"""A rain rule: estimate a side's remaining scoring resources and revise its target when play stops.

The resources of an innings state are the runs that first innings went on to score from that state.
Raw means are noisy for rare states and could reward losing a wicket, so they are smoothed with an
isotonic regression that is non-increasing in both overs completed and wickets lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import BALLS_PER_OVER, WICKETS_PER_INNINGS
from scorebook.functions.values import or_zero
from scorebook.operators.isotonic import fit_decreasing_isotonic
from scorebook.operators.scratch import materialize, materialize_with_count
from scorebook.operators.skew import lookup_join
from scorebook.reports.expectancy import run_expectancy
from scorebook.reports.fixtures import key_by_match_id
from scorebook.reports.innings import get_chases, innings_scores, with_chase_state
from scorebook.sources.tables import Tables

AXES = ("overs_done", "wickets_down")


def fit_resource_table(tables: Tables) -> DataFrame:
    """Return the `run_expectancy` rows with `resources`, in runs, fitted per format."""
    expectancy = run_expectancy(tables.match_info, tables.innings, tables.deliveries)
    return fit_decreasing_isotonic(
        expectancy, ["overs"], AXES, "mean_runs_to_come", "balls", "resources"
    )


def compute_revised_targets(tables: Tables, resources: DataFrame) -> DataFrame:
    """Return the final state of each chase, with its target scaled to the resources used.

    `share_left` is the ratio of remaining to starting resources; it and `revised_target` are null
    if the starting resources are zero. `stopped_short` is true if the chase ended below its target
    with balls and wickets remaining. Chases with no deliveries, or in a format missing from
    `resources`, are excluded.
    """
    final_states = (
        get_chases(tables.innings)
        .join(
            key_by_match_id(tables.match_info).select("match_id", "overs"), "match_id"
        )
        .join(innings_scores(tables.deliveries), "inning_id")
        .withColumnsRenamed({"runs": "score", "wickets": "wickets_down"})
    )
    points = {
        "start": _grid_point(F.col("allotment"), F.lit(0)),
        "stop": _grid_point(F.col("balls_left"), F.col("wickets_down")),
    }
    state_cols = ["inning_id", "score", "wickets_down", "balls_left"]
    final_states = with_chase_state(final_states).withColumns(points)
    final_states = materialize(final_states.select(*state_cols, "target_runs", *points))

    distinct_points = final_states.select(
        F.explode(F.array(*points)).alias("point")
    ).distinct()
    point_resources, num_points = materialize_with_count(
        _look_up_resources(distinct_points, resources)
    )
    for point_col in points:
        lookup_df = point_resources.toDF(point_col, f"at_{point_col}")
        final_states = lookup_join(
            final_states, lookup_df, point_col, num_points, spread_by="inning_id"
        )

    share_left = F.try_divide("at_stop", "at_start")
    can_continue = (F.col("balls_left") > 0) & (
        F.col("wickets_down") < WICKETS_PER_INNINGS
    )
    return final_states.dropna(subset="at_start").select(
        *state_cols,
        share_left.alias("share_left"),
        (1 + (F.col("target_runs") - 1) * (1 - share_left)).alias("revised_target"),
        (can_continue & (F.col("score") < F.col("target_runs"))).alias("stopped_short"),
    )


def _grid_point(balls_left: Column, wickets_down: Column) -> Column:
    """Return the grid point of a full-length innings with the same balls and wickets remaining."""
    overs_done = F.floor(F.col("overs") - balls_left / BALLS_PER_OVER)
    coordinates = (
        value.cast("bigint").alias(axis)
        for value, axis in zip((overs_done, wickets_down), AXES)
    )
    return F.struct("overs", *coordinates)


def _look_up_resources(points: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the maximum resources at or after each point, or 0 if none. Both inputs are grids."""
    point = F.col("point")
    is_at_or_after = [F.col(axis) >= point[axis] for axis in AXES]
    max_resources = F.max(
        F.when(is_at_or_after[0] & is_at_or_after[1], F.col("resources"))
    )
    joined = points.join(resources, point.overs == F.col("overs"))
    return joined.groupBy("point").agg(or_zero(max_resources).alias("resources"))
