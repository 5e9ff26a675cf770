"""Jobs that load, update, audit and export the warehouse tables.

Jobs that update tables never modify `data_dir`. They copy its tables to `out_dir` on the first run
and use that copy from then on.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.defaults import (
    BATTING_SEASON,
    BOWLER,
    LEADERBOARD_SIZE,
    TEAM_SEASON,
    resolve_output_folder,
    get_output_store,
)
from scorebook.reports.batting import top_strike_rates
from scorebook.reports.matchups import strike_rates_against
from scorebook.reports.teams import best_team_by_gender
from scorebook.schemas import STORED_TABLES
from scorebook.warehouse import (
    append,
    compaction,
    duplicates,
    exchange,
    export,
    feed,
    profile,
    refresh,
    repair,
    sample,
    seasons,
    upsert,
    vacuum,
)
from scorebook.warehouse.audit import audit, audit_cricket_rules
from scorebook.warehouse.store import open_tables


def warehouse_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the warehouse from the archives and return one row per loaded match."""
    archives_df = open_tables(spark, data_dir).match_archives
    return refresh.loaded_matches(
        refresh.refresh(get_output_store(spark, out_dir), archives_df)
    )


def warehouse_refresh_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh from error-free archives only and return each archive's status."""
    archives_df = open_tables(spark, data_dir).match_archives
    version = refresh.refresh(
        get_output_store(spark, out_dir), archives_df, whole_archives_only=True
    )
    return refresh.loaded_archives(version)


def warehouse_refresh_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, commits: int = 3
) -> DataFrame:
    """Load the archives in several commits, stopping after the first and then resuming."""
    archives_df = open_tables(spark, data_dir).match_archives
    output_folder = resolve_output_folder(spark, out_dir)
    archives_per_commit = min(
        math.ceil(archives_df.count() / commits), refresh.ARCHIVES_PER_COMMIT
    )
    refresh.load_in_steps(
        get_output_store(spark, output_folder),
        archives_df,
        archives_per_commit,
        max_commits=1,
    )
    final_version = refresh.load_in_steps(
        get_output_store(spark, output_folder), archives_df, archives_per_commit
    )
    return refresh.loaded_innings(final_version)


def archive_to_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bowler: str = BOWLER,
    team_season: str = TEAM_SEASON,
    batting_season: str = BATTING_SEASON,
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Load the archives, then write the bowler, strike-rate and best-team reports."""
    store = get_output_store(spark, out_dir)
    tables = refresh.refresh(store, open_tables(spark, data_dir).match_archives)
    reports = store.publish(
        vs_bowler=strike_rates_against(tables.players, tables.deliveries, bowler),
        top_strike_rate=top_strike_rates(
            tables.players,
            tables.match_info,
            tables.innings,
            tables.deliveries,
            batting_season,
            limit,
        ),
        best_team=best_team_by_gender(tables.match_info, tables.innings, team_season),
    )

    def read_report(report_name: str, *columns) -> DataFrame:
        report_df = reports.read(report_name).select(F.lit(report_name), *columns)
        return report_df.toDF("report", "gender", "name", "figure")

    return (
        read_report("vs_bowler", F.lit(""), "name", "strike_rate")
        .union(read_report("top_strike_rate", F.lit(""), "player_name", "strike_rate"))
        .union(read_report("best_team", "gender", "team", "max_win_percentage"))
    )


def warehouse_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the match files to the warehouse as new matches and return the appended deliveries."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    store.start_from(tables)
    return append.appended_deliveries(append.append_files(store, tables.match_files))


def players_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new players from the match files into the player table and return all players."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    store.start_from(tables, ("players",))
    return append.merged_players(append.merge_players(store, tables.match_files))


def match_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the match files into the warehouse and return the upsert outcome for each match."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    store.start_from(tables)
    return upsert.upsert_outcomes(upsert.upsert_matches(store, tables.match_files))


def feed_to_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append matches from the live feed to the warehouse and return the appended innings."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    store.start_from(tables)
    return feed.appended_innings(feed.append_feed(store, tables.ball_feed))


def duplicate_match_removal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the warehouse without exact duplicate matches and list all duplicate match headers."""
    version = duplicates.deduplicate_matches(
        open_tables(spark, data_dir), get_output_store(spark, out_dir)
    )
    return version.read("repeated_matches")


def warehouse_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write matches and deliveries with obvious errors corrected and return every changed value."""
    repaired_version = repair.repair(
        open_tables(spark, data_dir), get_output_store(spark, out_dir)
    )
    return repaired_version.read(repair.REPAIR_LOG_TABLE)


def warehouse_vacuum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the warehouse, refresh it from the archives, then vacuum the superseded files."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    store.publish(**{name: tables.read(name) for name in STORED_TABLES})
    refreshed_version = refresh.refresh(store, tables.match_archives)
    return vacuum.storage_report(tables, refreshed_version, vacuum.vacuum(store))


def warehouse_compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_rows: int = compaction.MAX_ROWS_PER_FILE,
    instalments: int = 4,
) -> DataFrame:
    """Copy the warehouse in batches, compact its files in key order, and compare before and after."""
    store = get_output_store(spark, out_dir)
    store.start_from(open_tables(spark, data_dir), instalments=instalments)
    fragmented_version = store.latest()
    table_sizes = compaction.measure_table_sizes(fragmented_version)
    compacted_version = compaction.compact(store, file_rows, table_sizes)
    return compaction.compaction_report(
        fragmented_version, compacted_version, table_sizes
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each warehouse column: nulls, defaults, distinct values, mode and range."""
    return profile.table_profile(open_tables(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse rows that fail referential integrity or consistency checks."""
    return audit(open_tables(spark, data_dir))


def play_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored deliveries that violate the laws of cricket."""
    tables = open_tables(spark, data_dir)
    return audit_cricket_rules(tables.deliveries, tables.innings)


def season_ball_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: str = BATTING_SEASON,
) -> DataFrame:
    """Overwrite one season partition of the wide delivery table and return totals per season.

    The full table is published first if it does not exist yet.
    """
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    if seasons.SEASON_TABLE not in store.latest().names:
        seasons.publish_seasons(tables, store)
    return seasons.season_totals(seasons.rewrite_season(tables, store, season))


def table_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the warehouse tables as text, then read them back and profile every column."""
    tables = open_tables(spark, data_dir)
    exported_tables = export.export_tables(
        tables, resolve_output_folder(spark, out_dir)
    )
    return profile.column_profile(exported_tables, sized_by=tables)


def match_documents_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per stored match."""
    return exchange.export_documents(
        open_tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def match_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write tables for a reproducible sample of matches, stratified by season and gender."""
    tables = open_tables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return sample.sampled_matches(sample.publish_sample(tables, store, one_in, seed))
