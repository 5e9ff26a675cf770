"""Backfill jobs that replay a stored table through a streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.defaults import get_output_store
from scorebook.streaming import corrections, files, live, matchups, timeline
from scorebook.streaming.replay import replay
from scorebook.warehouse.store import open_tables


def stream_match_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest match files incrementally with exactly-once semantics."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    job = partial(files.ingest_matches, players=tables.players)
    return files.ingested_innings(replay(tables.match_files, "file_id", job, store))


def stream_team_win_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update win records incrementally as new and revised match files arrive."""
    match_files = open_tables(spark, data_dir).match_files
    store = get_output_store(spark, out_dir)
    return files.current_win_records(
        replay(match_files, "file_id", files.track_win_records, store)
    )


def stream_matchup_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the totals for each batter-bowler pair incrementally as deliveries are stored."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    version = replay(tables.deliveries, "id", matchups.track_matchups, store)
    return matchups.current_matchups(version, tables.players)


def stream_ball_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply inserts, corrections and deletes from the feed to the live balls table."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    job = partial(live.track_balls, players=tables.players)
    return live.current_balls(replay(tables.ball_feed, "sent_at", job, store))


def stream_live_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a scoreboard for each live innings, accounting for corrected balls."""
    feed = open_tables(spark, data_dir).ball_feed
    store = get_output_store(spark, out_dir)
    return live.SCORES.read(replay(feed, "sent_at", live.track_scores, store))


def stream_scoring_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum runs and wickets per live match in 30-minute sliding windows, separating late events."""
    feed = open_tables(spark, data_dir).ball_feed
    store = get_output_store(spark, out_dir)
    return timeline.WINDOWS.read(
        replay(feed, "sent_at", timeline.track_scoring_windows, store)
    )


def stream_play_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each live match into periods of continuous play."""
    feed = open_tables(spark, data_dir).ball_feed
    store = get_output_store(spark, out_dir)
    return timeline.SESSIONS.read(
        replay(feed, "sent_at", timeline.track_play_sessions, store)
    )


def stream_correction_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join live corrections to the original events sent within an hour of them."""
    feed = open_tables(spark, data_dir).ball_feed
    store = get_output_store(spark, out_dir)
    return corrections.CORRECTION_PAIRS.read(
        replay(feed, "sent_at", corrections.track_corrections, store)
    )
