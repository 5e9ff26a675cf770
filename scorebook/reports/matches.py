"""Match-level reports: results, the toss, venues and officials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import WICKETS_PER_INNINGS, is_wicket
from scorebook.functions.values import is_non_empty, or_blank, or_zero, percentage
from scorebook.reports.fixtures import key_by_match_id, get_opening_innings
from scorebook.reports.innings import get_first_two_innings, innings_scores

# Maps each `match_info` column that names an official to that official's role.
OFFICIAL_ROLES = {
    "umpire1": "umpire",
    "umpire2": "umpire",
    "tv_umpire": "tv_umpire",
    "reserve_umpire": "reserve_umpire",
    "match_referee": "match_referee",
}


def match_results(
    match_info: DataFrame, innings: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Derive the result from the deliveries for each match whose second innings is a chase.

    The margin is in wickets if the target was `chased` and in runs if it was `defended`. `agrees`
    indicates whether the recorded winner matches the derived result.
    """
    first, second = F.col("first"), F.col("second")
    matches = get_first_two_innings(innings, deliveries).where(second.target_runs > 0)
    run_deficit = second.target_runs - 1 - second.runs
    is_chased = run_deficit < 0
    is_tied = run_deficit == 0
    derived_winner = F.when(is_chased, second.team).when(~is_tied, first.team)
    return matches.join(key_by_match_id(match_info), "match_id").select(
        "match_id",
        or_blank(first.team).alias("first_team"),
        or_blank(second.team).alias("second_team"),
        first.runs.alias("first_runs"),
        second.runs.alias("second_runs"),
        F.when(is_chased, "chased")
        .when(is_tied, "tied")
        .otherwise("defended")
        .alias("verdict"),
        F.when(is_chased, WICKETS_PER_INNINGS - second.wickets)
        .otherwise(run_deficit)
        .alias("margin"),
        (or_blank("winner") == or_blank(derived_winner)).alias("agrees"),
    )


def toss_advantage(match_info: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate over a cube of season, gender and toss decision.

    A rolled-up dimension shows 'all'. `grain` is the grouping ID that identifies subtotal rows: a
    bitmask with 4 for a rolled-up season, 2 for gender and 1 for the toss decision.
    """
    dimensions = ["season", "gender", "toss_decision"]
    decided_matches = match_info.where(
        is_non_empty("winner") & is_non_empty("toss_winner")
    )
    cube = decided_matches.fillna("", dimensions).cube(dimensions)
    counts = cube.agg(
        F.grouping_id().cast("int").alias("grain"),
        F.count("*").alias("decided"),
        F.count_if(F.col("winner") == F.col("toss_winner")).alias("toss_winner_won"),
    )
    return counts.fillna("all", dimensions).select(
        "grain",
        *dimensions,
        "decided",
        "toss_winner_won",
        percentage("toss_winner_won", "decided").alias("win_percentage"),
    )


def venue_par_scores(
    match_info: DataFrame, innings: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize first-innings totals per venue and format: mean, stddev, exact quartiles, max."""
    totals = get_opening_innings(innings).join(innings_scores(deliveries), "inning_id")
    totals = totals.join(
        key_by_match_id(match_info).where(is_non_empty("venue")), "match_id"
    )
    # The exact percentile keeps one count per distinct total, so its memory use is bounded by the
    # range of scores rather than the number of matches.
    quartiles = F.percentile("runs", [0.25, 0.5, 0.75])
    return totals.groupBy("venue", or_blank("match_type")).agg(
        F.count("*").alias("match_count"),
        F.avg("runs").alias("mean_total"),
        F.stddev_samp("runs").alias("spread"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        F.max("runs").alias("highest"),
    )


def official_records(
    match_info: DataFrame, deliveries: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the match count per official and role, and the lbw share of those matches' wickets."""
    official_structs = (
        F.struct(F.col(column).alias("name"), F.lit(role).alias("role"))
        for column, role in OFFICIAL_ROLES.items()
    )
    assignments = key_by_match_id(match_info).select(
        "match_id", F.inline(F.array_distinct(F.array(*official_structs)))
    )
    dismissals = deliveries.where(is_wicket()).groupBy("match_id")
    dismissals = dismissals.agg(
        F.count("*").alias("wickets"),
        F.count_if(F.col("wicket_kind") == "lbw").alias("lbws"),
    )
    assignments = assignments.where(is_non_empty("name")).join(
        dismissals, "match_id", "left"
    )
    records = assignments.groupBy("name", "role").agg(
        F.count("*").alias("match_count"),
        or_zero(F.sum("wickets")).alias("wickets"),
        or_zero(F.sum("lbws")).alias("lbws"),
    )
    lbw_share = F.try_divide("lbws", "wickets").alias("lbw_share")
    return records.join(players, "name", "left").select(
        "name", "role", "registry", "match_count", "wickets", "lbws", lbw_share
    )
