"""Build the player table from the documents' registries and resolve player names against it.

Names and identifiers are both unique in the player table, and the first pair to use either takes
precedence. As a result, a second person with a known name is merged into the first, and a known
person under a new spelling stays unresolved. `scorebook.ingest.quality` measures both effects.

The functions in this module operate on staged documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.ingest.staging import (
    IdHighWaterMarks,
    join_to_staged,
    assign_document_keys,
)
from scorebook.operators.parallel import run_concurrently
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import SaltedRows
from scorebook.schemas import PLAYER_ROLES


@dataclass(frozen=True)
class ResolvedDocuments:
    """Documents with keys assigned and player names resolved, ready to be unnested."""

    numbered: DataFrame
    identifiers: DataFrame
    new_players: DataFrame

    @property
    def with_identifiers(self) -> DataFrame:
        return join_to_staged(self.numbered, self.identifiers, "left")


def extract_registry_entries(staged: DataFrame) -> DataFrame:
    """Return each document's `name, registry` pairs; `entry` sorts by load order, then position."""
    exploded = staged.select(
        "load_order", F.posexplode("people").alias("position", "pair")
    )
    return exploded.select("pair.*", F.struct("load_order", "position").alias("entry"))


def extract_ball_player_names(staged: DataFrame) -> SaltedRows:
    """Return the distinct player names on each document's balls.

    A match has about a thousand references to some two dozen players. Resolving the distinct names
    takes one small join, whereas resolving them per ball would take five large ones.
    """
    all_names = F.concat(*(F.col(f"balls.{role}") for role in PLAYER_ROLES))
    distinct_names = F.explode_outer(F.array_distinct(all_names)).alias("name")
    return SaltedRows(
        materialize(staged.select("doc_key", "load_order", distinct_names)).dropna(),
        "name",
        "doc_key",
    )


def resolve_player_ids(names: SaltedRows, players: DataFrame) -> DataFrame:
    """Return an `identifiers` map per `doc_key`, from the names on its balls to player ids."""
    matched = names.join(players)
    if "entry" in players.columns:
        matched = matched.where(is_known_at_load_time())
    identifiers = F.map_from_entries(F.collect_list(F.struct("name", "registry")))
    return materialize(matched.groupBy("doc_key").agg(identifiers.alias("identifiers")))


def is_known_at_load_time() -> Column:
    """Check whether a name matches a player accepted by the time its document was loaded."""
    already_accepted = F.isnull("entry") | (
        F.col("entry.load_order") <= F.col("load_order")
    )
    return F.isnotnull("registry") & already_accepted
