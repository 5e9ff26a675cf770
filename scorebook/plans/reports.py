"""Batch reporting jobs over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.defaults import (
    BATTING_SEASON,
    BOWLER,
    LEADERBOARD_SIZE,
    TEAM_SEASON,
    get_output_store,
)
from scorebook.reports import (
    adhoc,
    approximate,
    batting,
    bowling,
    careers,
    expectancy,
    innings,
    matches,
    matchups,
    teams,
)
from scorebook.warehouse.store import open_tables


def sql_over_tables(
    spark: SparkSession, data_dir: str, season: str = BATTING_SEASON
) -> DataFrame:
    """Count a season's dismissals by batting team, bowler and kind using parameterized SQL."""
    tables = open_tables(spark, data_dir)
    return adhoc.run_sql(
        tables, adhoc.DISMISSALS_BY_BOWLER_SQL, {"season": str(season)}
    )


def team_win_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, matches and win percentage per season, gender and team."""
    tables = open_tables(spark, data_dir)
    return teams.win_records(tables.match_info, tables.innings)


def top_team_by_gender(
    spark: SparkSession, data_dir: str, season: str = TEAM_SEASON
) -> DataFrame:
    """Return the team with the highest win percentage in a season for each gender."""
    tables = open_tables(spark, data_dir)
    return teams.best_team_by_gender(tables.match_info, tables.innings, season)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    tables = open_tables(spark, data_dir)
    return teams.head_to_head(tables.match_info, tables.innings)


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings for each event and season."""
    tables = open_tables(spark, data_dir)
    return teams.event_standings(tables.match_info, tables.innings, tables.deliveries)


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current win streaks."""
    tables = open_tables(spark, data_dir)
    return teams.win_streaks(tables.match_info, tables.innings)


def team_phase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's run rate in the opening, middle and closing overs, by season."""
    tables = open_tables(spark, data_dir)
    return teams.phase_rates(tables.match_info, tables.innings, tables.deliveries)


def top_strike_rates(
    spark: SparkSession,
    data_dir: str,
    season: str = BATTING_SEASON,
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the batters with the highest strike rates in a season."""
    tables = open_tables(spark, data_dir)
    return batting.top_strike_rates(
        tables.players,
        tables.match_info,
        tables.innings,
        tables.deliveries,
        season,
        limit,
    )


def season_strike_rate_leaders(
    spark: SparkSession,
    data_dir: str,
    min_balls: int = 30,
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return strike-rate leaders per season and gender who faced at least `min_balls` balls."""
    tables = open_tables(spark, data_dir)
    return batting.season_leaders(
        tables.players, tables.deliveries, tables.match_info, min_balls, limit
    )


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard for each innings."""
    tables = open_tables(spark, data_dir)
    return batting.batting_scorecards(tables.deliveries, tables.players)


def batter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's pre-match form over the previous five matches and the previous year."""
    tables = open_tables(spark, data_dir)
    return batting.recent_form(tables.deliveries, tables.match_info)


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fifty and hundred, ranked by balls taken."""
    tables = open_tables(spark, data_dir)
    return batting.milestones(tables.deliveries, tables.match_info)


def batting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a batter passes each score, treating not-outs as censored."""
    tables = open_tables(spark, data_dir)
    return batting.survival_curves(tables.deliveries, tables.match_info)


def bowling_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling scorecard for each innings."""
    return bowling.bowling_scorecards(open_tables(spark, data_dir).deliveries)


def wicket_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hat-tricks and other streaks of wickets on a bowler's consecutive deliveries."""
    return bowling.wicket_streaks(open_tables(spark, data_dir).deliveries)


def strike_rates_vs_bowler(
    spark: SparkSession, data_dir: str, bowler: str = BOWLER
) -> DataFrame:
    """Return each batter's balls, runs and strike rate against the given bowler."""
    tables = open_tables(spark, data_dir)
    return matchups.strike_rates_against(tables.players, tables.deliveries, bowler)


def all_matchup_strike_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter's record against each bowler with their record against all others."""
    tables = open_tables(spark, data_dir)
    return matchups.all_matchups(tables.deliveries, tables.players)


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting, bowling, catch and award statistics for each player."""
    tables = open_tables(spark, data_dir)
    return careers.player_careers(tables.players, tables.deliveries, tables.match_info)


def player_match_log(
    spark: SparkSession, data_dir: str, player: str = BOWLER
) -> DataFrame:
    """Return per-match batting, bowling and fielding statistics for the given player."""
    tables = open_tables(spark, data_dir)
    return careers.match_log(tables.players, tables.deliveries, player)


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams each player batted for, with the date range of each spell."""
    tables = open_tables(spark, data_dir)
    return careers.team_spells(tables.deliveries, tables.innings, tables.match_info)


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score totals for each innings."""
    tables = open_tables(spark, data_dir)
    return innings.innings_totals(tables.innings, tables.deliveries)


def ball_by_ball_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboard after each delivery, including the remaining target in a chase."""
    tables = open_tables(spark, data_dir)
    return innings.scoreboard(tables.deliveries, tables.innings)


def over_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs, wickets and cumulative score for each over."""
    return innings.over_summaries(open_tables(spark, data_dir).deliveries)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting partnerships in each innings."""
    return innings.partnerships(open_tables(spark, data_dir).deliveries)


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected remaining runs for each first-innings game state."""
    tables = open_tables(spark, data_dir)
    return expectancy.run_expectancy(
        tables.match_info, tables.innings, tables.deliveries
    )


def player_runs_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs added or saved per player in first innings of decided limited-overs matches."""
    return expectancy.runs_added(open_tables(spark, data_dir))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each result and margin from deliveries and reconcile with the recorded winner."""
    tables = open_tables(spark, data_dir)
    return matches.match_results(tables.match_info, tables.innings, tables.deliveries)


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate by season, gender and decision, with totals."""
    return matches.toss_advantage(open_tables(spark, data_dir).match_info)


def venue_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical first-innings totals for each venue."""
    tables = open_tables(spark, data_dir)
    return matches.venue_par_scores(
        tables.match_info, tables.innings, tables.deliveries
    )


def official_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each umpire's and referee's workload and the lbw share in their matches."""
    tables = open_tables(spark, data_dir)
    return matches.official_records(
        tables.match_info, tables.deliveries, tables.players
    )


def approx_distinct_matchups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-season sketches and use them to estimate distinct batters, bowlers and matchups."""
    tables = open_tables(spark, data_dir)
    sketches = approximate.build_season_sketches(tables.deliveries, tables.match_info)
    version = get_output_store(spark, out_dir).publish(season_sketches=sketches)
    return approximate.estimate_distinct_counts(version.read("season_sketches"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of individual scores and strike rates per format and gender."""
    tables = open_tables(spark, data_dir)
    return approximate.estimate_score_quantiles(tables.deliveries, tables.match_info)
