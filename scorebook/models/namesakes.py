"""Entity resolution for different people whom ingestion merged under one name.

A *stint* is all of a player ID's matches for one side (a gender and a team), and is assumed to
belong to one person. Stints in men's and women's cricket belong to different people. Within a
gender, an ID is one person unless it appears for two sides on the same day. Such a *shared* ID is
split into its stints, and two stints are merged again only if

- other players are known to have transferred from the first side to the second, and
- the merged person never plays for two sides on the same day.

Namesakes in the same side cannot be distinguished.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import is_non_empty
from scorebook.ingest.lookup import alias_player_columns
from scorebook.operators.components import connected_components
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import salted_join
from scorebook.reports.fixtures import key_by_inning_id, get_two_team_matches
from scorebook.sources.tables import Tables

CAREER_KEY = ["player_id", "gender"]
DEBUT_ORDER = ["first_date", "team"]


def disambiguate_namesakes(tables: Tables, min_transfers: int = 2) -> DataFrame:
    """Return one row per stint, with the `person_no` that it most likely belongs to.

    The `people` sharing a player ID are numbered from 1 by debut date, then debut team.
    `min_transfers` is the number of other players who must have moved between two sides for that
    transfer to be considered plausible.

    Matches without a date, a gender or two named teams are not used for disambiguation. A player
    who appears only in such matches is treated as one person, in a row with null side and dates.
    """
    participants = materialize(_get_innings_participants(tables.deliveries))
    appearances = materialize(_build_appearances(tables, participants))
    stints = appearances.groupBy("stint", *CAREER_KEY, "team").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("match_count"),
    )
    shared_ids = materialize(
        _find_same_day_conflicts(appearances, CAREER_KEY).withColumn(
            "shared", F.lit(True)
        )
    )
    stints = salted_join(stints, shared_ids, CAREER_KEY, "left", spread_by="team")
    stints = materialize(stints.fillna(False, "shared"))

    chains = materialize(_build_transfer_chains(stints, _routes(stints, min_transfers)))
    invalid_chains = _find_same_day_conflicts(
        appearances.join(chains, "stint"), ["chain"]
    )
    stints = stints.join(
        chains.join(invalid_chains, "chain", "left_anti"), "stint", "left"
    )
    person_key = F.when(F.col("shared"), F.coalesce("chain", "stint")).otherwise(
        F.col("gender")
    )
    stints = materialize(stints.withColumn("person", person_key))

    debut = F.min(F.struct(*DEBUT_ORDER, "gender")).alias("debut")
    persons = stints.groupBy("player_id", "person").agg(debut)
    by_debut = order_groups(persons, ["player_id"], ["debut"], sized_by=stints)
    persons = by_debut.numbered("person_no").rows
    person_counts = persons.groupBy("player_id").agg(F.count("*").alias("people"))
    person_counts = person_counts.join(
        alias_player_columns(tables.players, "player_id", "name"), "player_id", "left"
    )
    resolved = stints.join(persons, ["player_id", "person"])
    resolved = salted_join(
        resolved,
        materialize(person_counts),
        "player_id",
        spread_by="stint",
        sized_by=stints,
    )
    unmatched = _get_players_without_stints(participants, stints, tables.players)
    return resolved.unionByName(unmatched, allowMissingColumns=True).select(
        "player_id",
        "name",
        "people",
        "person_no",
        "gender",
        "team",
        "first_date",
        "last_date",
        "match_count",
    )


def _get_innings_participants(deliveries: DataFrame) -> DataFrame:
    player_ids = F.posexplode(F.array("bowler_id", "batter_id", "non_striker_id"))
    participants = deliveries.select(
        "inning_id", "match_id", player_ids.alias("at", "player_id")
    ).dropna()
    return participants.withColumn("batted", F.col("at") > 0).drop("at").distinct()


def _get_players_without_stints(
    participants: DataFrame, stints: DataFrame, players: DataFrame
) -> DataFrame:
    match_counts = participants.groupBy("player_id").agg(
        F.count_distinct("match_id").alias("match_count")
    )
    unmatched = match_counts.join(
        stints.select("player_id").distinct(), "player_id", "left_anti"
    )
    with_names = unmatched.join(
        alias_player_columns(players, "player_id", "name"), "player_id", "left"
    )
    return with_names.withColumns({"people": F.lit(1), "person_no": F.lit(1)})


def _build_appearances(tables: Tables, participants: DataFrame) -> DataFrame:
    """Return one row per player, side and match. Bowlers are assigned to the non-batting side."""
    matches = get_two_team_matches(tables.match_info, tables.innings)
    matches = matches.where(is_non_empty("date") & is_non_empty("gender"))
    innings = (
        key_by_inning_id(tables.innings)
        .where(is_non_empty("team"))
        .join(matches, "match_id")
    )
    is_team_a = (F.col("team") == F.col("team_a")) == F.col("batted")
    team = F.when(is_team_a, F.col("team_a")).otherwise(F.col("team_b")).alias("team")
    appearances = participants.drop("match_id").join(innings, "inning_id")
    appearances = appearances.select(*CAREER_KEY, team, "match_id", "date").distinct()
    return appearances.withColumn("stint", F.to_json(F.array(*CAREER_KEY, "team")))


def _find_same_day_conflicts(appearances: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the distinct keys that appear for more than one side on the same day."""
    daily = appearances.groupBy(*key_cols, "date").agg(
        (F.min("team") != F.max("team")).alias("clash")
    )
    return daily.where("clash").select(key_cols).distinct()


def _team_key() -> Column:
    return F.to_json(F.array("gender", "team"))


def _routes(stints: DataFrame, min_transfers: int) -> DataFrame:
    """Return the transfers (`src` side to `dst` side) made by at least `min_transfers` unshared IDs."""
    careers = order_groups(stints.where(~F.col("shared")), CAREER_KEY, DEBUT_ORDER).lag(
        src=_team_key()
    )
    transfers = careers.rows.select("src", _team_key().alias("dst")).dropna()
    return materialize(
        transfers.groupBy("src", "dst").count().where(F.col("count") >= min_transfers)
    )


def _build_transfer_chains(stints: DataFrame, routes: DataFrame) -> DataFrame:
    """Assign a `chain` key to consecutive stints of a shared ID that are linked by transfer routes.

    Stints are ordered within each connected component (`circuit`) of the route graph, so that
    namesakes in other components do not break a chain.
    """
    components = connected_components(routes).selectExpr(
        "id AS dst", "component AS circuit"
    )
    candidates = (
        stints.where("shared").withColumn("dst", _team_key()).join(components, "dst")
    )
    partition_cols = ["player_id", "circuit"]
    transfers = (
        order_groups(candidates, partition_cols, DEBUT_ORDER).lag(src="dst").rows
    )
    transfers = transfers.join(routes, ["src", "dst"], "left")
    linked = order_groups(
        transfers, partition_cols, DEBUT_ORDER, candidates
    ).running_sum(breaks=F.isnull("count"))
    return linked.rows.select(
        "stint", F.to_json(F.struct(*partition_cols, "breaks")).alias("chain")
    )
