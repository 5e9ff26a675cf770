"""Cricket scoring rules as column expressions over `deliveries` and `match_info`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.values import ColumnOrName, as_column, or_zero

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10

# Dismissal types that are credited to the bowler.
BOWLER_WICKET_KINDS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)


def bat_runs() -> Column:
    """Return the runs scored off the bat, treating null as 0."""
    return or_zero(F.col("runs_batter")).cast("bigint")


def team_runs() -> Column:
    """Return the total runs scored from a delivery, treating null as 0."""
    return or_zero(F.col("runs_total")).cast("bigint")


def is_legal_ball() -> Column:
    """Check whether a delivery counts towards the over. Wides and no-balls are bowled again."""
    return (F.col("wides") == 0) & (F.col("no_balls") == 0)


def is_wicket() -> Column:
    return F.col("wicket") == 1


def is_dismissal() -> Column:
    """Check whether a batter was out. Retired hurt is excluded, as the batter may bat again."""
    return is_wicket() & ~F.col("wicket_kind").eqNullSafe("retired hurt")


def is_bowler_wicket() -> Column:
    """Check whether the delivery took a wicket credited to the bowler. Never null."""
    return is_wicket() & F.coalesce(
        F.col("wicket_kind").isin(*BOWLER_WICKET_KINDS), F.lit(False)
    )


def has_both_players() -> Column:
    """Check whether a delivery has both a batter id and a bowler id."""
    return F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull()


def strike_rate(runs: ColumnOrName = "runs", balls: ColumnOrName = "balls") -> Column:
    """Return runs per 100 balls, or null for zero balls. Equal ratios give identical values."""
    return F.try_divide(as_column(runs) * 100.0, balls)


def run_rate(runs: ColumnOrName, legal_balls: ColumnOrName) -> Column:
    """Return runs per over, or null if there are no legal balls."""
    return F.try_divide(as_column(runs) * float(BALLS_PER_OVER), legal_balls)


def overs_to_balls(overs: ColumnOrName) -> Column:
    """Convert overs in cricket notation to a ball count: 17.4 means 17 overs and 4 balls."""
    overs = as_column(overs)
    partial_over = overs % 1
    return (
        (overs - partial_over) * BALLS_PER_OVER + F.round(partial_over * 10)
    ).try_cast("bigint")


def parse_match_date(date: ColumnOrName = "date") -> Column:
    """Parse a match date, returning null unless it is a valid date in YYYY-MM-DD format."""
    date = as_column(date)
    return F.when(date.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), date.try_cast("date"))
