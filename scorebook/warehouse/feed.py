"""Loading of live matches from the ball feed into the stored tables, before their files arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import team_runs
from scorebook.functions.values import (
    alias_columns,
    or_blank,
    coalesce_empty_array,
    or_zero,
)
from scorebook.ingest.staging import IdHighWaterMarks
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from scorebook.operators.skew import salted_join
from scorebook.schemas import EXTRA_KINDS, PLAYER_ROLES, STORED_TABLES
from scorebook.warehouse.load import last_ids
from scorebook.warehouse.store import TableStore, Version

FEED_MATCHES_TABLE = "feed_matches"
BALL_KEY = ["match_ref", "innings_no", "over", "ball"]
MICROS_PER_DAY = 86_400_000_000


def append_feed(store: TableStore, feed: DataFrame) -> Version:
    """Append the current balls from a table of feed messages, with their innings and matches.

    Messages are deduplicated per ball by highest revision, then highest message id. A ball is
    dropped if its latest message withdraws it. Ids continue from the highest stored ones, ordered
    by match, innings, over and ball. Names are resolved against `players`, which is not modified.

    The same commit maps each `match_ref` to its match id in `feed_matches`. The tables are
    append-only and each match is loaded only once, so load a match only after play has ended.
    """
    with scratch_scope(store.spark), store.commit() as txn:
        balls = _get_current_balls(feed)
        if FEED_MATCHES_TABLE in txn.names:
            balls = balls.join(txn.read(FEED_MATCHES_TABLE), "match_ref", "left_anti")
        balls, ball_count = materialize_with_count(balls)
        if ball_count or FEED_MATCHES_TABLE not in txn.names:
            balls = materialize(_assign_ids(balls, last_ids(txn)))
            txn.append(
                match_info=_build_match_info(balls),
                innings=_build_innings(balls),
                deliveries=_build_deliveries(balls, txn.players),
                feed_matches=balls.groupBy("match_ref", "match_id").agg(
                    F.min("inning_id").alias("first_inning_id"),
                    F.min("id").alias("first_ball_id"),
                ),
            )
    return store.latest()


def appended_innings(version: Version) -> DataFrame:
    """Return one summary row per stored innings that was loaded from the feed."""
    feed_matches = version.read(FEED_MATCHES_TABLE)
    # Exclude older orphaned rows whose match id has since been assigned to a feed match.
    min_ball_id = F.lit(feed_matches.agg(F.min("first_ball_id")).first()[0])
    balls = version.deliveries.where(F.col("id") >= min_ball_id).join(
        feed_matches, "match_id"
    )
    aggregates = {
        "balls": F.count("*"),
        "first_ball_id": F.min("id"),
        "runs": F.sum(team_runs()),
        "wickets": F.sum("wicket"),
        "unresolved_batters": F.count_if(F.isnull("batter_id")),
    }
    feed_balls = balls.where(F.col("id") >= F.col("first_ball_id"))
    summary = feed_balls.groupBy("inning_id", "match_id", "match_ref").agg(
        *alias_columns(aggregates)
    )
    summary = summary.join(
        version.innings.selectExpr("id AS inning_id", "team"), "inning_id"
    )
    summary = summary.join(
        version.match_info.selectExpr("id AS match_id", "date"), "match_id"
    )
    return summary.select(
        "inning_id", "match_id", "match_ref", "date", "team", *aggregates
    )


def _get_current_balls(feed: DataFrame) -> DataFrame:
    """Return the latest revision of each ball, excluding withdrawn balls.

    Values follow the `deliveries` schema, except that players are still identified by name.
    """
    first_wicket = F.get("wickets", 0)
    has_wicket = F.size(coalesce_empty_array("wickets")) > 0
    extras = {
        column: or_zero(F.col("extras")[key]) for column, key in EXTRA_KINDS.items()
    }
    derived_columns = {
        **extras,
        "runs_batter": or_zero(F.col("runs.batter")),
        "runs_extra": or_zero(
            sum(runs.cast("bigint") for runs in extras.values()).try_cast("int")
        ),
        "runs_total": or_zero(F.col("runs.total")),
        "wicket": has_wicket.cast("int"),
        "wicket_kind": F.when(has_wicket, or_blank(first_wicket.kind)),
        "player_out": first_wicket.player_out,
        "fielder": F.get(first_wicket.fielders, 0)["name"],
    }
    passthrough_columns = (
        "withdrawn",
        "bowled_at",
        "team",
        "batter",
        "bowler",
        "non_striker",
    )
    message = F.struct(
        "revision", "message_id", *passthrough_columns, *alias_columns(derived_columns)
    )
    latest_messages = feed.groupBy(BALL_KEY).agg(F.max(message).alias("message"))
    return latest_messages.select(*BALL_KEY, "message.*").where(~F.col("withdrawn"))


def _assign_ids(balls: DataFrame, max_ids: IdHighWaterMarks) -> DataFrame:
    is_new_match = ~F.col("match_ref").eqNullSafe(F.col("last_match"))
    is_new_innings = is_new_match | (F.col("innings_no") != F.col("last_innings"))
    numbered = (
        order_groups(balls, [], BALL_KEY)
        .lag(last_match="match_ref", last_innings="innings_no")
        .running_sum(match_id=is_new_match, inning_id=is_new_innings, id=F.lit(1))
    )
    offsets = {
        "match_id": max_ids.matches,
        "inning_id": max_ids.innings,
        "id": max_ids.balls,
    }
    return numbered.rows.withColumns(
        {key: F.col(key) + offset for key, offset in offsets.items()}
    )


def _build_match_info(balls: DataFrame) -> DataFrame:
    # Counting days from the epoch gives the UTC date regardless of the session time zone.
    start_micros = F.unix_micros(F.min("bowled_at"))
    midnight_micros = start_micros - F.pmod(start_micros, F.lit(MICROS_PER_DAY))
    match_date = F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))
    matches = balls.groupBy(F.col("match_id").alias("id"))
    return _with_defaults(
        matches.agg(or_blank(match_date.cast("string")).alias("date")), "match_info"
    )


def _build_innings(balls: DataFrame) -> DataFrame:
    team_counts = balls.groupBy(
        F.col("inning_id").alias("id"), "match_id", "team"
    ).count()
    most_frequent_team = F.min_by(
        "team", F.struct(F.isnull("team"), -F.col("count"), "team")
    )
    innings = team_counts.groupBy("id", "match_id").agg(
        or_blank(most_frequent_team).alias("team")
    )
    return _with_defaults(innings, "innings")


def _build_deliveries(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Build `deliveries` rows, resolving all five player roles in one join salted against skew."""
    player_name = F.explode(
        F.array_distinct(F.array_compact(F.array(*PLAYER_ROLES)))
    ).alias("name")
    matched_players = salted_join(
        balls.select("id", player_name), players, "name", spread_by="id"
    )
    ids_by_name = F.map_from_entries(
        F.collect_list(F.struct("name", "registry"))
    ).alias("people")
    resolved = balls.join(
        matched_players.groupBy("id").agg(ids_by_name), "id", "left"
    ).withColumns(
        {
            column: F.try_element_at("people", role)
            for role, column in PLAYER_ROLES.items()
        }
    )
    return _with_defaults(resolved, "deliveries")


def _with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Conform `df` to a stored table's schema, filling missing columns with '' or 0."""

    def conform_column(name: str, data_type: str) -> Column:
        default = F.lit("" if data_type == "STRING" else 0)
        return (
            (F.col(name) if name in df.columns else default).cast(data_type).alias(name)
        )

    return df.select(
        *(
            conform_column(name, data_type)
            for name, data_type in STORED_TABLES[table].items()
        )
    )
