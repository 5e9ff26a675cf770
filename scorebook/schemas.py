"""Schemas for the match document, the raw inputs and the four stored tables."""

# Ball fields that must match the schema for their document to be valid.
VALIDATED_BALL_FIELDS = """
    runs STRUCT<batter INT, total INT>,
    wickets ARRAY<STRUCT<kind STRING, player_out STRING, fielders ARRAY<STRUCT<name STRING>>>>
"""

# Read as strings: `batter` is a name or an object with a name; `extras` is not always an object.
BALL_FIELDS = f"""
    batter STRING, bowler STRING, non_striker STRING, extras STRING, {VALIDATED_BALL_FIELDS}
"""

# Match document DDL template; `ball_fields` takes either field list above. Other keys are ignored.
DOCUMENT_FIELDS = """
    info STRUCT<
        city STRING,
        dates ARRAY<STRING>,
        event STRUCT<name STRING, match_number INT>,
        gender STRING,
        match_type STRING,
        match_type_number INT,
        officials STRUCT<
            match_referees ARRAY<STRING>,
            reserve_umpires ARRAY<STRING>,
            tv_umpires ARRAY<STRING>,
            umpires ARRAY<STRING>>,
        outcome STRUCT<winner STRING, `by` STRUCT<wickets INT>>,
        overs INT,
        player_of_match ARRAY<STRING>,
        registry STRUCT<people MAP<STRING, STRING>>,
        season STRING,
        team_type STRING,
        toss STRUCT<decision STRING, winner STRING>,
        venue STRING>,
    innings ARRAY<STRUCT<
        team STRING,
        target STRUCT<overs DOUBLE, runs INT>,
        overs ARRAY<STRUCT<`over` DOUBLE, deliveries ARRAY<STRUCT<{ball_fields}>>>>>>
"""

# Maps column names to types for each table, in column order.
STORED_TABLES = {
    "players": {"name": "STRING", "registry": "STRING"},
    "match_info": {
        "id": "BIGINT",
        "city": "STRING",
        "date": "STRING",
        "event_name": "STRING",
        "match_number": "INT",
        "gender": "STRING",
        "match_type": "STRING",
        "match_type_number": "INT",
        "match_referee": "STRING",
        "reserve_umpire": "STRING",
        "tv_umpire": "STRING",
        "umpire1": "STRING",
        "umpire2": "STRING",
        "winner": "STRING",
        "win_by_wickets": "INT",
        "overs": "INT",
        "player_of_match": "STRING",
        "season": "STRING",
        "team_type": "STRING",
        "venue": "STRING",
        "toss_decision": "STRING",
        "toss_winner": "STRING",
    },
    "innings": {
        "id": "BIGINT",
        "team": "STRING",
        "target_overs": "DOUBLE",
        "target_runs": "INT",
        "match_id": "BIGINT",
    },
    "deliveries": {
        "id": "BIGINT",
        "batter_id": "STRING",
        "bowler_id": "STRING",
        "non_striker_id": "STRING",
        "over": "DOUBLE",
        "runs_batter": "INT",
        "wides": "INT",
        "no_balls": "INT",
        "byes": "INT",
        "leg_byes": "INT",
        "runs_extra": "INT",
        "runs_total": "INT",
        "inning_id": "BIGINT",
        "wicket": "INT",
        "wicket_kind": "STRING",
        "player_out": "STRING",
        "fielder": "STRING",
        "match_id": "BIGINT",
    },
}

INPUT_TABLES = {
    "match_archives": {
        "archive_id": "BIGINT",
        "path": "STRING",
        "fetched_at": "TIMESTAMP",
        "content": "BINARY",
    },
    "match_files": {
        "file_id": "BIGINT",
        "path": "STRING",
        "modified_at": "TIMESTAMP",
        "body": "STRING",
    },
    "ball_feed": {
        "message_id": "BIGINT",
        "match_ref": "BIGINT",
        "innings_no": "INT",
        "over": "INT",
        "ball": "INT",
        "revision": "INT",
        "withdrawn": "BOOLEAN",
        "bowled_at": "TIMESTAMP",
        "sent_at": "TIMESTAMP",
        "team": "STRING",
        "batter": "STRING",
        "bowler": "STRING",
        "non_striker": "STRING",
        "runs": "STRUCT<batter INT, total INT>",
        "extras": "STRUCT<wides INT, noballs INT, byes INT, legbyes INT, penalty INT>",
        "wickets": (
            "ARRAY<STRUCT<kind STRING, player_out STRING, fielders ARRAY<STRUCT<name STRING>>>>"
        ),
    },
}

TABLES = STORED_TABLES | INPUT_TABLES

# Maps the five player roles on a ball from their name in a document to their `deliveries` column.
PLAYER_ROLES = {
    "batter": "batter_id",
    "bowler": "bowler_id",
    "non_striker": "non_striker_id",
    "player_out": "player_out",
    "fielder": "fielder",
}

# Maps each extras column in `deliveries` to its key in a document or feed message.
# Penalty runs have no column and are included only in `runs_total`.
EXTRA_KINDS = {
    "wides": "wides",
    "no_balls": "noballs",
    "byes": "byes",
    "leg_byes": "legbyes",
}


def get_column_names(table: str) -> list[str]:
    """The column names of a table, in order. An unknown table is a `ValueError`."""
    if table not in TABLES:
        raise ValueError(
            f"unknown table {table!r}; expected one of {', '.join(TABLES)}"
        )
    return list(TABLES[table])


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"`{name}` {TABLES[table][name]}" for name in get_column_names(table)
    )
