"""Maintain current balls and scores for live matches from a stream with the `ball_feed` schema.

For each ball, the message with the highest revision takes precedence, with ties broken by highest
ID. If that message is a withdrawal, the ball is deleted and older messages cannot restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.values import coalesce_empty_array, or_zero
from scorebook.ingest.lookup import alias_player_columns
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import salted_join
from scorebook.schemas import EXTRA_KINDS
from scorebook.streaming.sink import KeyedTable, commit_each_batch
from scorebook.warehouse.store import Draft, TableStore, Version

INNINGS_KEY = ("match_ref", "innings_no")
BALL_KEY = (*INNINGS_KEY, "over", "ball")

BALLS = KeyedTable("live_balls", BALL_KEY)
REPORTED_BALLS = KeyedTable("reported_balls", BALL_KEY)
SCORES = KeyedTable("live_scores", INNINGS_KEY)


def track_balls(
    feed: DataFrame, store: TableStore, players: DataFrame
) -> DataStreamWriter:
    """Upsert and delete rows in `BALLS`, resolving player names against `players`."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        resolved = changes = materialize(batch)
        for role in ("batter", "bowler"):
            player_lookup = alias_player_columns(players, f"{role}_id", role)
            resolved = salted_join(
                resolved,
                player_lookup,
                role,
                "left",
                spread_by="message_id",
                sized_by=changes,
            )
        BALLS.upsert(txn, resolved, delete_if=F.col("withdrawn"))

    return commit_each_batch(_get_latest_messages(feed), store, process_batch)


def current_balls(version: Version) -> DataFrame:
    """Return the current, non-withdrawn balls written by `track_balls`."""
    return BALLS.read(version).select(
        *BALL_KEY,
        "message_id",
        "revision",
        "batter_id",
        "bowler_id",
        "runs_batter",
        "runs_extra",
        "runs_total",
        "wicket",
    )


def track_scores(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain `SCORES` by re-aggregating the innings affected by each micro-batch.

    An innings is deleted when all of its balls have been withdrawn.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        changes = REPORTED_BALLS.upsert(txn, batch, delete_if=F.col("withdrawn"))
        affected_innings = changes.select(*INNINGS_KEY)
        scores = _aggregate_scores(REPORTED_BALLS.read(txn, affected_innings))
        scores = affected_innings.distinct().join(scores, list(INNINGS_KEY), "left")
        SCORES.upsert(txn, scores, delete_if=F.col("runs").isNull())

    return commit_each_batch(_get_latest_messages(feed), store, process_batch)


def flatten_messages(feed: DataFrame) -> DataFrame:
    """Flatten nested scoring fields into columns, with nulls as 0. Extras exclude penalty runs."""
    wides, no_balls, byes, leg_byes = (
        or_zero(F.col("extras")[kind]).cast("bigint") for kind in EXTRA_KINDS.values()
    )
    scoring_columns = {
        "runs_batter": or_zero(F.col("runs.batter")),
        "runs_extra": or_zero((wides + no_balls + byes + leg_byes).try_cast("int")),
        "runs_total": or_zero(F.col("runs.total")),
        "wicket": (F.size(coalesce_empty_array("wickets")) > 0).cast("int"),
        "legal": (wides == 0) & (no_balls == 0),
    }
    return feed.withColumns(scoring_columns).drop("runs", "extras", "wickets")


def _get_latest_messages(feed: DataFrame) -> DataFrame:
    message = F.struct(
        "revision",
        "message_id",
        "withdrawn",
        "team",
        "batter",
        "bowler",
        "runs_batter",
        "runs_extra",
        "runs_total",
        "wicket",
        "legal",
    )
    latest = (
        flatten_messages(feed).groupBy(*BALL_KEY).agg(F.max(message).alias("message"))
    )
    return latest.select(*BALL_KEY, "message.*")


def _aggregate_scores(balls: DataFrame) -> DataFrame:
    last_ball = F.max(F.struct("over", "ball", "team", "batter", "bowler"))
    return balls.groupBy(*INNINGS_KEY).agg(
        last_ball.team.alias("team"),
        F.sum("runs_total").alias("runs"),
        F.sum("wicket").alias("wickets"),
        F.count_if("legal").alias("legal_balls"),
        F.count_if(F.col("revision") > 0).alias("corrected"),
        last_ball.batter.alias("last_batter"),
        last_ball.bowler.alias("last_bowler"),
    )
