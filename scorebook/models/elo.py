"""Monthly Elo ratings of teams.

Months are processed sequentially, but all teams are updated in parallel within a month by message
passing: each team sends its rating to its opponents and computes its own update from the messages
it receives. This takes one shuffle per month.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import parse_match_date
from scorebook.functions.values import (
    or_blank,
    coalesce_empty_array,
    or_zero,
    sum_columns,
)
from scorebook.operators.components import symmetrize_edges
from scorebook.operators.scratch import materialize, materialize_with_metrics
from scorebook.reports.fixtures import get_decided_matches

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A rating advantage of this many points corresponds to 10:1 odds of winning.
ELO_SCALE = 400.0
MONTHS_PER_JOB = 6


def compute_elo_ratings(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return each team's `rating` after every month in which it played a dated match with a winner.

    Teams are keyed by gender and name. All matches in a month use the start-of-month ratings, so
    their order does not matter and the rating changes sum to zero.
    """
    fixtures = _aggregate_monthly_results(match_info, innings).groupBy(
        "src", "rating_month"
    )
    opponents = F.collect_list(F.struct("dst", "played")).alias("opponents")
    fixtures, metrics = materialize_with_metrics(
        fixtures.agg(opponents, *sum_columns("played", "won")),
        months=F.collect_set("rating_month"),
    )
    months = sorted(metrics["months"])

    # `ratings` holds a team's rating at the start of a job, then after each month of that job.
    teams = (
        fixtures.select("src").distinct().withColumn("ratings", F.lit([INITIAL_RATING]))
    )
    results = [fixtures.withColumn("rating", F.lit(INITIAL_RATING)).limit(0)]
    for start in range(0, len(months), MONTHS_PER_JOB):
        job_months = months[start : start + MONTHS_PER_JOB]
        month_no = F.array_position(F.lit(job_months), F.col("rating_month")).cast(
            "int"
        )
        job_fixtures = fixtures.where(F.col("rating_month").isin(job_months))
        entries = F.collect_list(F.struct(month_no, F.struct("opponents", "won")))
        schedules = job_fixtures.groupBy("src").agg(
            F.map_from_entries(entries).alias("schedule")
        )

        teams = teams.withColumn("ratings", F.slice("ratings", -1, 1))
        teams = materialize(
            _update_monthly_ratings(
                teams.join(schedules, "src", "left"), len(job_months)
            )
        )
        rating = F.get("ratings", month_no).alias("rating")
        results.append(
            job_fixtures.join(teams, "src").select(*fixtures.columns, rating)
        )

    parsed_key = F.from_json("src", "gender STRING, team STRING").alias("side")
    ratings = reduce(DataFrame.unionByName, results).select(parsed_key, "*")
    return ratings.select("side.*", "rating_month", "played", "won", "rating")


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """Return the expected win rate of a team with `rating` against one with `opponent_rating`."""
    return 1 / (1 + 10 ** ((opponent_rating - rating) / ELO_SCALE))


def _aggregate_monthly_results(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Count the matches `played` and `won` per month, team (`src`) and opponent (`dst`)."""

    def team_key(team_col: str) -> Column:
        return F.to_json(F.struct(or_blank("gender"), F.col(team_col).alias("team")))

    matches = get_decided_matches(match_info, innings).where(
        parse_match_date().isNotNull()
    )
    matches = matches.select(
        team_key("team_a").alias("src"),
        team_key("team_b").alias("dst"),
        team_key("winner").alias("winner"),
        F.substring("date", 1, len("YYYY-MM")).alias("rating_month"),
    )
    matchups = symmetrize_edges(matches).groupBy("rating_month", "src", "dst")
    return matchups.agg(
        F.count("*").alias("played"),
        F.count_if(F.col("winner") == F.col("src")).alias("won"),
    )


def _update_monthly_ratings(teams: DataFrame, num_months: int) -> DataFrame:
    """Append a rating for each month, using one message per opponent rather than one per match."""
    current_rating = F.element_at("team.ratings", -1)
    month_results = F.col("team.schedule")[F.size("team.ratings")]

    def build_message(
        recipient: Column, team_state: Column, played: Column, won: Column
    ) -> Column:
        payload = F.struct(
            current_rating.alias("rating"), played.alias("played"), won.alias("won")
        )
        return F.struct(
            recipient.alias("src"), team_state.alias("team"), payload.alias("news")
        )

    def build_opponent_message(fixture: Column) -> Column:
        return build_message(fixture.dst, F.lit(None), fixture.played, F.lit(0))

    def add_residual(acc: Column, payload: Column) -> Column:
        return (
            acc
            + payload.won
            - payload.played * expected_score(current_rating, payload.rating)
        )

    # Each team also sends its state to itself, so each iteration reads the previous one only once.
    self_message = build_message(
        F.col("src"), F.col("team"), F.lit(0), or_zero(month_results.won)
    )
    messages = F.inline(
        F.concat(
            F.array(self_message),
            F.transform(
                coalesce_empty_array(month_results.opponents), build_opponent_message
            ),
        )
    )
    message_aggs = F.first("team", ignorenulls=True).alias("team"), F.collect_list(
        "news"
    ).alias("news")
    delta = K_FACTOR * F.aggregate(F.sort_array("news"), F.lit(0.0), add_residual)
    updated_state = F.col("team").withField(
        "ratings", F.array_append("team.ratings", current_rating + delta)
    )

    teams = teams.select("src", F.struct("ratings", "schedule").alias("team"))
    for _ in range(num_months):
        teams = (
            teams.select(messages)
            .groupBy("src")
            .agg(*message_aggs)
            .select("src", updated_state.alias("team"))
        )
    return teams.select("src", "team.ratings")
