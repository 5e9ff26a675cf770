"""A small, self-contained sample of the tables, for development and tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import or_blank
from scorebook.operators.ordering import order_groups
from scorebook.operators.skew import salted_join
from scorebook.schemas import PLAYER_ROLES, get_column_names
from scorebook.sources.tables import Tables
from scorebook.warehouse.load import match_contents
from scorebook.warehouse.store import TableStore, Version


def draw_stratified_sample(
    match_info: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in `one_in` matches, rounded up, from each season and gender stratum.

    Matches are ranked by a hash of their id and the seed, so the sample does not depend on row
    order or partitioning.
    """
    stratum = F.struct(or_blank("season"), or_blank("gender")).alias("group")
    matches = match_info.select(
        "id", stratum, F.xxhash64(F.lit(seed), "id").alias("lot")
    )
    stratum_sizes = matches.groupBy("group").agg(F.count("*").alias("group_size"))
    ranked = order_groups(matches, ["group"], ["lot", "id"]).numbered("place").rows
    ranked = salted_join(
        ranked, stratum_sizes, "group", spread_by="id", sized_by=matches
    )
    sampled = ranked.where((F.col("place") - 1) * one_in < F.col("group_size"))
    return sampled.select("id", "group.*", "group_size")


def publish_sample(
    source: Tables, store: TableStore, one_in: int = 10, seed: int = 0
) -> Version:
    """Publish the sampled matches, their innings and deliveries, and the referenced players."""
    with store.commit() as txn:
        txn.replace(draw=draw_stratified_sample(source.match_info, one_in, seed))
        sampled_ids = txn.read("draw").select("id")

        def filter_to_sample(table: str, join_key: str) -> DataFrame:
            df = source.read(table).join(
                sampled_ids.toDF(join_key), join_key, "left_semi"
            )
            return df.select(get_column_names(table))

        txn.replace(
            match_info=filter_to_sample("match_info", "id"),
            innings=filter_to_sample("innings", "match_id"),
            deliveries=filter_to_sample("deliveries", "match_id"),
        )
        player_id = F.explode(F.array(*PLAYER_ROLES.values())).alias("registry")
        referenced_ids = txn.deliveries.select(player_id).distinct()
        players = source.players.join(referenced_ids, "registry", "left_semi")
        txn.replace(players=players.select(get_column_names("players")))
    return store.latest()


def sampled_matches(version: Version) -> DataFrame:
    """Return the sampled matches with their stratum size and their innings and ball counts."""
    match_counts = match_contents(version).select("id", "innings_count", "balls")
    return version.read("draw").join(match_counts, "id")
