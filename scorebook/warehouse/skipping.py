"""Parquet writer options that let queries filtering on a player skip most row groups.

Balls are stored in load order, so min/max statistics on player IDs cannot prune row groups.
Dictionary filtering can, but Parquet drops dictionary encoding for high-cardinality columns, such
as the player columns of a large table. In that case it writes the bloom filter configured here.
"""

from collections.abc import Iterable

from scorebook.schemas import PLAYER_ROLES

# A quarter of Parquet's default: about 10,000 matches, so a typical player is absent from a group.
ROW_GROUP_BYTES = 32 << 20
PLAYERS_PER_ROW_GROUP = 250_000


def data_skipping_options(columns: Iterable[str]) -> dict[str, object]:
    """Return Parquet writer options for data skipping; empty if there are no player columns."""
    options = {}
    for column in set(columns) & set(PLAYER_ROLES.values()):
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = PLAYERS_PER_ROW_GROUP
        options["parquet.block.size"] = ROW_GROUP_BYTES
    return options
