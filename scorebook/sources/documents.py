"""Validation and parsing of match documents.

Spark's JSON parser reads each body once in the JVM. It handles typical documents and common errors
but rejects some valid JSON: a duplicate key whose earlier value has the wrong type, an int written
as `20.0`, nesting a thousand levels deep, or a very long key. Bodies that may hit these cases fall
back to a second pass with a tokenizer that has no such limits (see `tokens` and `layout`).
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.json import (
    UNLIMITED_JSON_OPTIONS,
    as_int,
    mark_ambiguous_strings,
    extract_person_name,
    extract_numeric_fields,
    text_field,
    strip_string_marker,
)
from scorebook.functions.values import (
    ColumnOrName,
    as_column,
    let,
    or_blank,
    coalesce_empty_array,
    or_zero,
)
from scorebook.operators.shards import new_row_key, sharded_table
from scorebook.schemas import (
    BALL_FIELDS,
    VALIDATED_BALL_FIELDS,
    DOCUMENT_FIELDS,
    EXTRA_KINDS,
)
from scorebook.sources.layout import parse_with_tokenizer

DOCUMENT_SUFFIX = ".json"
DOCUMENT_PARTS = ("heading", "people", "innings", "balls")
COUNTED_PARTS = ("innings", "balls")
FILE_COLUMNS = ("path", "body")

OK = "ok"
SKIPPED = "skipped"
UNDETERMINED = "unsettled"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    **UNLIMITED_JSON_OPTIONS,
}
# The only limit in Spark's JSON parser that no option can override.
MAX_KEY_LENGTH = 50_000
FRACTION_OR_EXPONENT = r":\s*+-?[0-9]++[.eE]"


def parse_documents(
    files: DataFrame,
    parts: tuple[str, ...] = DOCUMENT_PARTS,
    keep_bodies: bool = True,
    columns: tuple[str, str] = FILE_COLUMNS,
) -> DataFrame:
    """Add a parse `status` and the requested `parts`; `columns` names the path and body columns.

    The status is the first of these that applies:

    - `skipped`: the path does not end in `.json`;
    - `empty`: the body is null or blank;
    - `malformed`: the body is not exactly one complete JSON value in UTF-8;
    - `not_object`: that value is not an object;
    - `mistyped`: an int, number, array or object field has a value of a different type;
    - `ok`.

    The parts are populated for `ok` rows only. `heading` has the columns of `match_info`; `people`
    lists the registry's name and ID pairs; `innings` lists teams and targets; `balls` lists all
    deliveries in playing order, with players identified by name. For duplicate keys the last value
    is used. Invalid input never raises an error.

    The result is a sharded table (see `shards`) keyed by `doc_key`, with count columns for
    `innings` and `balls`. If `keep_bodies` is false, only rejected rows retain their body.
    """
    base_columns = [*files.columns, "doc_key"]
    is_undetermined = F.col("status") == UNDETERMINED

    def with_parts(parsed: DataFrame) -> DataFrame:
        counts = {
            f"{part}_count": F.size(part) for part in COUNTED_PARTS if part in parts
        }
        return parsed.select(
            *base_columns, "status", *_part_columns(parts)
        ).withColumns(counts)

    first_pass = parse_in_jvm(files, parts, keep_bodies, columns).withColumn(
        "doc_key", new_row_key()
    )
    with sharded_table(files.sparkSession, "doc_key") as table:
        if table.append_counting(with_parts(first_pass), is_undetermined):
            undetermined = table.read().where(is_undetermined).select(base_columns)
            table.append(
                with_parts(
                    _parse_with_tokenizer(undetermined, parts, keep_bodies, columns[1])
                )
            )
        return table.read().where(~is_undetermined)


def parse_in_jvm(
    files: DataFrame,
    parts: tuple[str, ...] = DOCUMENT_PARTS,
    keep_bodies: bool = True,
    columns: tuple[str, str] = FILE_COLUMNS,
) -> DataFrame:
    """Run the first pass, adding `status` (possibly `UNDETERMINED`) and the typed `_document`."""
    parsed = files.select("*", _build_jvm_parse_column(parts, keep_bodies, *columns))
    return parsed.withColumn(columns[1], F.col("_kept")).drop("_kept")


def explain_rejects(files: DataFrame) -> DataFrame:
    """Report each rejected file's first error as `file_id, path, status, place, problem`.

    `place` is a line and column for malformed JSON, or a path such as `$.innings[1].target.runs`
    for a type mismatch. Both `place` and `problem` are null for an empty file.
    """
    rejects = parse_documents(files, (), keep_bodies=False).where(is_rejected())
    parse_error = parse_with_tokenizer(
        or_blank(F.col("body")), _build_document_ddl(())
    ).alias("fault")
    errors = rejects.select("file_id", "path", "status", parse_error)
    detail_columns = (
        F.when(F.col("status") != "empty", F.col("fault")[name]).alias(name)
        for name in ("place", "problem")
    )
    return errors.select("file_id", "path", "status", *detail_columns).distinct()


def is_readable() -> Column:
    return F.col("status") == OK


def is_rejected(status: ColumnOrName = "status") -> Column:
    """Return whether a file has the document suffix but failed parsing or validation."""
    return ~as_column(status).isin(OK, SKIPPED)


def _parse_with_tokenizer(
    files: DataFrame, parts: tuple[str, ...], keep_bodies: bool, body: str
) -> DataFrame:
    parsed = files.withColumn(
        "_read", parse_with_tokenizer(F.col(body), _build_document_ddl(parts))
    )
    flattened = parsed.select(
        "*", "_read.status", F.col("_read.document").alias("_document")
    )
    return flattened.withColumn(body, F.when(is_rejected() | keep_bodies, F.col(body)))


def _build_document_ddl(parts: tuple[str, ...]) -> str:
    ball_fields = BALL_FIELDS if "balls" in parts else VALIDATED_BALL_FIELDS
    return DOCUMENT_FIELDS.format(ball_fields=ball_fields)


@cache
def _build_jvm_parse_column(
    parts: tuple[str, ...], keep_bodies: bool, path: str, body: str
) -> Column:
    """Build `status, _document, _kept` in one projection, as each extra one would copy the body.

    The expressions are large and depend only on the arguments, so they are cached.
    """
    text = F.col(body).cast("string")
    wrapped = F.concat(
        F.lit('{"items":'),
        _wrap_in_sentinels(text, mark_ambiguous_strings(text)),
        F.lit("}"),
    )
    schema = f"items ARRAY<STRUCT<mark STRING, {_build_document_ddl(parts)}>>, unparsed STRING"

    def validate_parsed(parsed: Column) -> Column:
        def build_result(status: Column) -> Column:
            return F.struct(
                status.alias("status"),
                F.when(status == OK, F.get(parsed["items"], 1)).alias("_document"),
                F.when(is_rejected(status) | keep_bodies, F.col(body)).alias("_kept"),
            )

        return let(_parse_status(F.col(path), text, parsed), build_result)

    return F.inline(
        F.transform(
            F.array(F.from_json(wrapped, schema, STRICT_JSON_OPTIONS)), validate_parsed
        )
    )


@cache
def _part_columns(parts: tuple[str, ...]) -> list[Column]:
    info = F.col("_document.info")
    innings = coalesce_empty_array("_document.innings")
    builders = {
        "heading": lambda: _extract_match_info(info),
        "people": lambda: _extract_people(info.registry.people),
        "innings": lambda: F.transform(innings, _extract_innings),
        "balls": lambda: F.flatten(F.transform(innings, _extract_innings_balls)),
    }
    return [builders[part]().alias(part) for part in parts]


def _wrap_in_sentinels(body: Column, value: Column) -> Column:
    """Wrap `value` in a JSON array between two sentinels derived from the hash of `body`.

    Spark's parser stops after the first value and ignores trailing content. Between two sentinels
    that the body cannot forge, it parses only if it is exactly one value.
    """
    sentinel = F.concat(F.lit('{"mark":"'), _sentinel(body), F.lit('"}'))
    return F.concat(
        F.lit("["), sentinel, F.lit(","), value, F.lit(","), sentinel, F.lit("]")
    )


def _sentinel(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _has_intact_sentinels(body: Column, items: Column) -> Column:
    def sentinels_match(elements: Column) -> Column:
        first = F.get(elements, 0)
        last = F.get(elements, 2)
        return (
            (F.size(elements) == 3) & (first == last) & first.contains(_sentinel(body))
        )

    return F.coalesce(let(items, sentinels_match), F.lit(False))


def _parse_status(path: Column, body: Column, parsed: Column) -> Column:
    items = parsed["items"]
    matches_schema = (
        parsed.unparsed.isNull()
        & F.get(items, 1).isNotNull()
        & _has_intact_sentinels(body, items.mark)
    )
    # `when` short-circuits, so the two extra parses run only for bodies that fail the schema check.
    return (
        F.when(~path.endswith(DOCUMENT_SUFFIX), SKIPPED)
        .when(~F.is_valid_utf8(body), "malformed")
        .when(matches_schema, OK)
        .when(body.isNull() | ~body.rlike(r"[^ \t\r\n]"), "empty")
        .when(_is_malformed(body), "malformed")
        .when(~_is_simple_value(body), UNDETERMINED)
        .when(~body.rlike(r"\A[ \t\r\n]*\{"), "not_object")
        .otherwise("mistyped")
    )


def _is_malformed(body: Column) -> Column:
    """Return whether the parser fails to skip `body` as an unknown field (works at any depth)."""
    wrapped = _wrap_in_sentinels(body, F.concat(F.lit('{"unread":'), body, F.lit("}")))
    parsed = F.from_json(wrapped, "ARRAY<STRUCT<mark STRING>>", STRICT_JSON_OPTIONS)
    return (F.octet_length(body) <= MAX_KEY_LENGTH) & ~_has_intact_sentinels(
        body, parsed.mark
    )


def _is_simple_value(body: Column) -> Column:
    """Return whether `body` is a single value that the parser rejects only on a type mismatch."""
    # Parsing as a variant fails on duplicate keys and on input beyond the parser's default limits.
    items = F.try_parse_json(_wrap_in_sentinels(body, body)).try_cast("ARRAY<STRING>")
    return ~body.rlike(FRACTION_OR_EXPONENT) & _has_intact_sentinels(body, items)


def _text_or_blank(value: Column) -> Column:
    return or_blank(text_field(value))


def _extract_match_info(info: Column) -> Column:
    officials = info.officials
    return F.struct(
        _text_or_blank(info.city).alias("city"),
        _text_or_blank(F.get(info.dates, 0)).alias("date"),
        _text_or_blank(info.event["name"]).alias("event_name"),
        or_zero(info.event.match_number).alias("match_number"),
        _text_or_blank(info.gender).alias("gender"),
        _text_or_blank(info.match_type).alias("match_type"),
        or_zero(info.match_type_number).alias("match_type_number"),
        _text_or_blank(F.get(officials.match_referees, 0)).alias("match_referee"),
        _text_or_blank(F.get(officials.reserve_umpires, 0)).alias("reserve_umpire"),
        _text_or_blank(F.get(officials.tv_umpires, 0)).alias("tv_umpire"),
        _text_or_blank(F.get(officials.umpires, 0)).alias("umpire1"),
        _text_or_blank(F.get(officials.umpires, 1)).alias("umpire2"),
        _text_or_blank(info.outcome.winner).alias("winner"),
        or_zero(info.outcome.by.wickets).alias("win_by_wickets"),
        or_zero(info.overs).alias("overs"),
        _text_or_blank(F.get(info.player_of_match, 0)).alias("player_of_match"),
        _text_or_blank(info.season).alias("season"),
        _text_or_blank(info.team_type).alias("team_type"),
        _text_or_blank(info.venue).alias("venue"),
        _text_or_blank(info.toss.decision).alias("toss_decision"),
        _text_or_blank(info.toss.winner).alias("toss_winner"),
    )


def _extract_people(registry: Column) -> Column:
    """Extract name and ID pairs. A duplicate name keeps its first position and its last ID."""
    entries = F.map_entries(registry)
    names = F.array_distinct(F.map_keys(registry))
    last_entries = F.transform(
        names,
        lambda name: F.element_at(
            F.filter(entries, lambda entry: entry.key == name), -1
        ),
    )
    deduplicated = F.when(F.size(names) == F.size(registry), entries).otherwise(
        last_entries
    )
    pairs = F.transform(deduplicated, _extract_registry_entry)
    return coalesce_empty_array(F.filter(pairs, lambda pair: pair.registry.isNotNull()))


def _extract_registry_entry(entry: Column) -> Column:
    return F.struct(
        strip_string_marker(entry.key).alias("name"),
        text_field(entry.value).alias("registry"),
    )


def _extract_innings(innings: Column) -> Column:
    return F.struct(
        _text_or_blank(innings.team).alias("team"),
        or_zero(innings.target.overs).alias("target_overs"),
        or_zero(innings.target.runs).alias("target_runs"),
    )


def _extract_innings_balls(innings: Column, innings_index: Column) -> Column:
    def extract_over_balls(over: Column, over_index: Column) -> Column:
        def extract_ball(ball: Column, ball_index: Column) -> Column:
            position_fields = (
                (innings_index + 1).alias("innings_no"),
                (over_index + 1).alias("over_pos"),
                (ball_index + 1).alias("ball_pos"),
                or_zero(over["over"]).alias("over"),
            )
            extras = extract_numeric_fields(ball.extras, EXTRA_KINDS.values())
            return let(
                extras,
                lambda counts: F.struct(
                    *position_fields, *_extract_ball_fields(ball, counts)
                ),
            )

        return F.transform(coalesce_empty_array(over.deliveries), extract_ball)

    return F.flatten(
        F.transform(coalesce_empty_array(innings.overs), extract_over_balls)
    )


def _extract_ball_fields(ball: Column, extras: Column) -> list[Column]:
    first_wicket = F.get(ball.wickets, 0)
    return [
        extract_person_name(ball.batter).alias("batter"),
        text_field(ball.bowler).alias("bowler"),
        text_field(ball.non_striker).alias("non_striker"),
        text_field(first_wicket.player_out).alias("player_out"),
        text_field(F.get(first_wicket.fielders, 0)["name"]).alias("fielder"),
        or_zero(ball.runs.batter).alias("runs_batter"),
        or_zero(ball.runs.total).alias("runs_total"),
        *(
            or_zero(as_int(extras[key])).alias(column)
            for column, key in EXTRA_KINDS.items()
        ),
        coalesce_empty_array(ball.wickets).alias("wickets"),
    ]
