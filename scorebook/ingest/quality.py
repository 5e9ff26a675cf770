"""Data quality reports on the errors caused by resolving players by name during a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import is_non_empty, or_blank
from scorebook.ingest.registry import (
    accept_players,
    resolve_player_ids,
    is_known_at_load_time,
    keys_players_and_names,
    extract_ball_player_names,
    extract_registry_entries,
)
from scorebook.ingest.staging import join_to_staged, deduplicate_staged_documents
from scorebook.ingest.unnest import delivery_id, listed_balls
from scorebook.operators.components import connected_components
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import salted_join
from scorebook.schemas import PLAYER_ROLES


def registry_conflicts(staged: DataFrame) -> DataFrame:
    """Return the registry pairs that a load drops, with the accepted players they conflict with.

    `name_held_by` is the identifier already assigned to the pair's name, and `registry_held_by` is
    the name already assigned to its identifier.
    """
    players = accept_players(staged)
    pair_columns = ["name", "registry"]
    pair_stats = extract_registry_entries(staged).groupBy(pair_columns)
    pair_stats = pair_stats.agg(
        F.min("entry.load_order.file_id").alias("first_file_id"),
        F.count_distinct("entry.load_order").alias("document_count"),
    )
    dropped = materialize(pair_stats.join(players, pair_columns, "left_anti"))
    name_owners = players.select("name", F.col("registry").alias("name_held_by"))
    registry_owners = players.select(
        "registry", F.col("name").alias("registry_held_by")
    )
    conflicts = salted_join(dropped, name_owners, "name", "left", spread_by="registry")
    conflicts = salted_join(
        conflicts,
        registry_owners,
        "registry",
        "left",
        spread_by="name",
        sized_by=dropped,
    )
    return conflicts.select(
        "name",
        "registry",
        "first_file_id",
        "document_count",
        "name_held_by",
        "registry_held_by",
    )


def unresolved_names(staged: DataFrame) -> DataFrame:
    """Return one row per ball and role whose name matched no player when its document was loaded.

    Names are looked up per document. Only balls with an unresolved name are exploded by role.
    """
    keys, players, names = keys_players_and_names(staged)
    unresolved = names.join(players, "left").where(
        is_non_empty("name") & ~is_known_at_load_time()
    )
    unresolved = unresolved.groupBy("doc_key").agg(
        F.collect_list("name").alias("missed")
    )
    documents = join_to_staged(staged, materialize(unresolved.join(keys, "doc_key")))

    balls = listed_balls(documents, "file_id", "balls_before", "missed")
    balls = balls.where(F.arrays_overlap(F.array(*PLAYER_ROLES), "missed"))
    unresolved_roles = _explode_player_roles(balls, list(PLAYER_ROLES)).where(
        F.array_contains("missed", F.col("name"))
    )
    return unresolved_roles.select(
        delivery_id().alias("delivery_id"), "role", "name", "file_id"
    )


def misattributed_balls(staged: DataFrame) -> DataFrame:
    """Count the balls and runs not credited to the player listed in the document's own registry.

    `own_id` is the identifier in the document's registry. `loaded_id` is the identifier that the
    load resolves, or '' if the name is unresolved.
    """
    identifiers = resolve_player_ids(
        extract_ball_player_names(staged), accept_players(staged)
    )
    documents = join_to_staged(
        deduplicate_staged_documents(staged), identifiers, "left"
    )
    documents = documents.withColumn("own", F.map_from_entries("people"))
    balls = listed_balls(documents, "doc_key", "identifiers", "own")
    attributions = _explode_player_roles(balls, ["batter", "bowler"]).withColumns(
        {
            "own_id": F.try_element_at("own", "name"),
            "loaded_id": or_blank(F.try_element_at("identifiers", "name")),
        }
    )
    mismatches = attributions.where(F.col("own_id") != F.col("loaded_id"))
    return mismatches.groupBy("role", "name", "own_id", "loaded_id").agg(
        F.count("*").alias("balls"),
        F.sum("runs_batter").alias("runs"),
        F.count_distinct("doc_key").alias("document_count"),
    )


def identity_clusters(staged: DataFrame, players: DataFrame) -> DataFrame:
    """Group all known (name, identifier) pairs into clusters of conflicting pairs.

    Clusters are connected components: pairs that share a name or an identifier are linked
    transitively. The `cluster_id` is the lowest identifier in the cluster.
    """
    staged_pairs = staged.select(F.inline("people"), F.lit(False).alias("is_stored"))
    stored_pairs = players.select("name", "registry", F.lit(True).alias("is_stored"))
    pairs = staged_pairs.unionByName(stored_pairs).groupBy("name", "registry")
    pairs = materialize(pairs.agg(F.max("is_stored").alias("is_stored")))

    # Link each identifier to the lowest one with the same name, instead of linking all pairs.
    min_ids = pairs.groupBy("name").agg(F.min("registry").alias("dst"))
    edges = salted_join(pairs, min_ids, "name", spread_by="registry")
    clusters = connected_components(edges.select(F.col("registry").alias("src"), "dst"))
    clusters = clusters.selectExpr("id AS registry", "component AS cluster_id")
    members = materialize(salted_join(pairs, clusters, "registry", spread_by="name"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count_distinct("name").alias("name_count"),
        F.count_distinct("registry").alias("registry_count"),
    )
    members = members.withColumn("pair", F.struct("name", "registry"))
    return salted_join(members, cluster_sizes, "cluster_id", spread_by="pair").select(
        "name", "registry", "cluster_id", "name_count", "registry_count", "is_stored"
    )


def _explode_player_roles(balls: DataFrame, roles: list[str]) -> DataFrame:
    role_structs = (
        F.struct(F.lit(role).alias("role"), F.col(role).alias("name")) for role in roles
    )
    return balls.select("*", F.inline(F.array(*role_structs)))
