"""Team reports: win records, head-to-head results, standings, streaks and run rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    BALLS_PER_OVER,
    is_legal_ball,
    run_rate,
    team_runs,
)
from scorebook.functions.values import is_non_empty, alias_columns, or_blank, percentage
from scorebook.operators.ordering import order_groups, top_n_per_group
from scorebook.operators.scratch import materialize
from scorebook.reports.fixtures import (
    key_by_inning_id,
    key_by_match_id,
    get_two_team_matches,
)
from scorebook.reports.innings import get_first_two_innings

# Zero-based [start, end) range of overs for each phase of a 20-over innings.
PHASES = {"opening": (0, 6), "middle": (6, 16), "closing": (16, 20), "overall": (0, 20)}


def win_records(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return wins, matches and win percentage per season (`year`), gender and team, newest first.

    A match counts as played only if the team batted in it. Teams without a win are excluded, and a
    win without an innings can push the percentage above 100.
    """
    records = _compute_win_percentages(match_info, innings)
    return records.orderBy(F.desc("year"), "gender", F.desc("win_percentage"), "team")


def best_team_by_gender(
    match_info: DataFrame, innings: DataFrame, season: str
) -> DataFrame:
    """Return the season's top team per gender by rounded win percentage, then name ascending."""
    records = _compute_win_percentages(
        match_info.where(F.col("season") == str(season)), innings
    )
    top_teams = top_n_per_group(records, ["gender"], [F.desc("win_percentage"), "team"])
    top_teams = top_teams.select(
        "gender", "team", F.col("win_percentage").alias("max_win_percentage")
    )
    return top_teams.orderBy("gender")


def head_to_head(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return the head-to-head record and latest result for each pair of teams that have played."""
    matches = get_two_team_matches(match_info, innings).fillna(
        "", ["gender", "date", "winner"]
    )
    winner = F.col("winner")
    records = matches.groupBy("gender", "team_a", "team_b").agg(
        F.count("*").alias("meetings"),
        F.count_if(winner == F.col("team_a")).alias("wins_a"),
        F.count_if(winner == F.col("team_b")).alias("wins_b"),
        F.count_if(~winner.isin(F.col("team_a"), F.col("team_b"))).alias("undecided"),
        F.max(F.struct("date", "match_id", "winner")).alias("last"),
    )
    last_match_columns = {
        "last_date": F.col("last.date"),
        "last_winner": F.col("last.winner"),
    }
    return records.withColumns(last_match_columns).drop("last")


def event_standings(
    match_info: DataFrame, innings: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Rank the teams in each event, season and gender by points, then net run rate.

    A win is worth two points and a match without a winner one. Only a match's first two innings
    count, and they must have different, non-empty team names.
    """
    first, second = F.col("first"), F.col("second")
    matches = key_by_match_id(match_info).where(is_non_empty("event_name"))
    matches = matches.join(get_first_two_innings(innings, deliveries), "match_id")
    has_team_names = is_non_empty(first.team) & is_non_empty(second.team)
    matches = matches.where(has_team_names & (first.team != second.team))
    team_opponent_pairs = F.array(
        F.struct(first.alias("own"), second.alias("other")),
        F.struct(second.alias("own"), first.alias("other")),
    )
    team_matches = matches.select(
        "event_name",
        or_blank("season"),
        or_blank("gender"),
        "winner",
        F.inline(team_opponent_pairs),
    )

    def runs_per_ball(innings_column: str) -> Column:
        return F.try_divide(
            F.sum(f"{innings_column}.runs"), F.sum(f"{innings_column}.legal_balls")
        )

    event_keys = ["event_name", "season", "gender"]
    win_count = F.count_if(F.col("winner") == F.col("own.team"))
    undecided_count = F.count_if(~is_non_empty("winner"))
    standings = team_matches.groupBy(*event_keys, "own.team").agg(
        F.count("*").alias("played"),
        win_count.alias("won"),
        undecided_count.alias("undecided"),
        (win_count * 2 + undecided_count).alias("points"),
        ((runs_per_ball("own") - runs_per_ball("other")) * BALLS_PER_OVER).alias(
            "net_run_rate"
        ),
    )
    # Round before sorting: mathematically equal rates can differ by floating-point error.
    sort_order = [
        F.desc("points"),
        F.round("net_run_rate", 12).desc_nulls_last(),
        "team",
    ]
    ranked = (
        order_groups(materialize(standings), event_keys, sort_order)
        .numbered("place")
        .rows
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def win_streaks(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return each team's longest win streak (the earliest, if tied) and its current streak."""
    team_keys = ["gender", "team"]
    appearances = (
        innings.where(is_non_empty("team")).select("match_id", "team").distinct()
    )
    results = appearances.join(
        key_by_match_id(match_info).where(is_non_empty("date")), "match_id"
    ).select(
        or_blank("gender"),
        "team",
        "date",
        "match_id",
        F.col("winner").eqNullSafe(F.col("team")).alias("won"),
    )
    is_win = F.col("won")
    # Gaps and islands: wins in the same streak share the same running count of non-wins.
    with_streak_ids = (
        order_groups(results, team_keys, ["date", "match_id"])
        .running_sum(setbacks=~is_win)
        .rows
    )
    streaks = with_streak_ids.groupBy(*team_keys, "setbacks").agg(
        F.count("*").alias("played"),
        F.count_if(is_win).alias("wins"),
        F.min(F.when(is_win, F.col("date"))).alias("streak_from"),
        F.max(F.when(is_win, F.col("date"))).alias("streak_to"),
    )
    longest_then_earliest = F.struct("wins", -F.col("setbacks"))
    return streaks.groupBy(team_keys).agg(
        F.sum("played").alias("played"),
        F.max("wins").alias("longest_streak"),
        F.max_by("streak_from", longest_then_earliest).alias("streak_from"),
        F.max_by("streak_to", longest_then_earliest).alias("streak_to"),
        F.max_by("wins", "setbacks").alias("current_streak"),
    )


def phase_rates(
    match_info: DataFrame, innings: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return 20-over run rates by team, season and phase, with the prior season's overall rate."""
    over = F.col("over")
    phase_filters = {
        phase: (over >= start) & (over < end) for phase, (start, end) in PHASES.items()
    }
    aggregates = {}
    for phase, condition in phase_filters.items():
        aggregates[f"{phase}_runs"] = F.sum(F.when(condition, team_runs()))
        aggregates[f"{phase}_balls"] = F.count_if(condition & is_legal_ball())
    scores = (
        deliveries.where(phase_filters["overall"])
        .groupBy("inning_id")
        .agg(*alias_columns(aggregates))
    )

    matches = key_by_match_id(match_info).where(
        (F.col("overs") == 20) & is_non_empty("season")
    )
    team_innings = (
        key_by_inning_id(innings).where(is_non_empty("team")).join(matches, "match_id")
    )
    seasons = team_innings.join(scores, "inning_id").groupBy(
        or_blank("gender"), "team", "season"
    )
    seasons = seasons.agg(
        *(
            run_rate(F.sum(f"{p}_runs"), F.sum(f"{p}_balls")).alias(f"{p}_rate")
            for p in PHASES
        )
    )
    season_window = Window.partitionBy("gender", "team").orderBy("season")
    return seasons.withColumn(
        "previous_rate", F.lag("overall_rate").over(season_window)
    )


def with_win_percentage(totals: DataFrame) -> DataFrame:
    """Filter `totals` to teams with at least one win and one match, and add `win_percentage`."""
    eligible_teams = totals.where(
        (F.col("total_wins") > 0) & (F.col("total_matches") > 0)
    )
    return eligible_teams.withColumn(
        "win_percentage", percentage("total_wins", "total_matches")
    )


def _compute_win_percentages(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    matches = key_by_match_id(match_info).withColumnRenamed("season", "year")
    group_keys = ["year", "gender", "team"]
    wins = matches.withColumnRenamed("winner", "team").select(
        *group_keys, F.lit(True).alias("is_win")
    )
    appearances = (
        innings.select("match_id", "team").distinct().join(matches, "match_id")
    )
    events = wins.union(appearances.select(*group_keys, F.lit(False))).dropna(
        subset=group_keys
    )
    totals = events.groupBy(group_keys).agg(
        F.count_if("is_win").alias("total_wins"),
        F.count_if(~F.col("is_win")).alias("total_matches"),
    )
    return with_win_percentage(totals)
