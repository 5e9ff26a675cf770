"""Jobs that inspect, validate and flatten archives and match files."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.ingest import census, editions, lookup, quality, registry, unnest
from scorebook.ingest.staging import (
    deduplicate_staged_documents,
    stage_files_with_keys,
    stage_files,
)
from scorebook.plans.defaults import get_output_store
from scorebook.sources import archives
from scorebook.sources.documents import explain_rejects
from scorebook.warehouse.intake import validate_files
from scorebook.warehouse.store import open_tables


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON members of all archives in load order, with size and digest."""
    return archives.list_members(open_tables(spark, data_dir).match_archives)


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archive's members, corruption, sizes and new content."""
    return archives.archive_inventory(open_tables(spark, data_dir).match_archives)


def document_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate match files, split them into accepted and rejected, and return each file's status."""
    files_df = open_tables(spark, data_dir).match_files
    return validate_files(get_output_store(spark, out_dir), files_df).read("verdicts")


def document_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and cause of the errors in each rejected match file."""
    return explain_rejects(open_tables(spark, data_dir).match_files)


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON paths and value types in match files to detect schema drift."""
    return census.profile_json_fields(open_tables(spark, data_dir).match_files)


def matches_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the header of each match file into one row."""
    files_df = open_tables(spark, data_dir).match_files
    return unnest.match_rows(stage_files_with_keys(files_df, "heading"), "file_id")


def innings_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per innings of each match file."""
    return unnest.innings_rows(
        stage_files_with_keys(open_tables(spark, data_dir).match_files, "innings")
    )


def deliveries_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery of each match file, with names resolved through the registries."""
    staged = stage_files(
        open_tables(spark, data_dir).match_files, "people", "innings", "balls"
    )
    return unnest.delivery_rows(registry.resolve(staged).with_identifiers)


def dismissals_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wicket and every fielder in the match files, not just the first of each."""
    staged = stage_files(open_tables(spark, data_dir).match_files, "innings", "balls")
    return unnest.dismissal_rows(deduplicate_staged_documents(staged))


def players_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player table from match files, keeping the first entry on a name or ID conflict."""
    staged = stage_files(open_tables(spark, data_dir).match_files, "people")
    players_df = registry.accept_players(staged)
    return players_df.selectExpr(
        "name", "registry", "entry.load_order.file_id AS first_file_id"
    )


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the namesakes and spelling variants a load drops, with the conflicting entry for each."""
    files_df = open_tables(spark, data_dir).match_files
    return quality.registry_conflicts(stage_files(files_df, "people"))


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names in match file deliveries that a load cannot resolve to a player ID."""
    files_df = open_tables(spark, data_dir).match_files
    return quality.unresolved_names(stage_files(files_df, "people", "balls"))


def misattributed_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deliveries and runs that a load attributes to the wrong player or to no player."""
    files_df = open_tables(spark, data_dir).match_files
    return quality.misattributed_balls(stage_files(files_df, "people", "balls"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names and IDs linked by the player table and the match file registries."""
    tables = open_tables(spark, data_dir)
    return quality.identity_clusters(
        stage_files(tables.match_files, "people"), tables.players
    )


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every name in the live feed and suggest the closest player for unmatched names."""
    tables = open_tables(spark, data_dir)
    return lookup.look_up_players(
        lookup.count_feed_names(tables.ball_feed), tables.players
    )


def file_edition_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of each match file, with each version's validity period."""
    history_df = editions.build_version_history(
        open_tables(spark, data_dir).match_files
    )
    return (
        get_output_store(spark, out_dir)
        .publish(edition_history=history_df)
        .read("edition_history")
    )


def edition_ball_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries added, removed or rescored in each new version of a match file."""
    return editions.diff_ball_versions(open_tables(spark, data_dir).match_files)
