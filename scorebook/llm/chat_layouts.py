"""Converting chat records of many layouts into canonical turns, with built-in functions only.

A record's fingerprint is the hash of its nested field paths. Each fingerprint that occurs selects a
layout once, and a layout is a declaration of where the turns are.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.json import (
    UNLIMITED_JSON_OPTIONS,
    mark_ambiguous_strings,
    text_field,
)
from scorebook.functions.values import (
    prevent_inlining,
    let,
    or_blank,
    coalesce_empty_array,
)
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import (
    materialize_and_clean_shuffles,
    materialize_with_count,
)
from scorebook.operators.skew import lookup_join


@dataclass(frozen=True)
class TurnSpec:
    """One turn of a fixed role, whose text is at `path`.

    Text at `addition` follows after a blank line. An `optional` turn is left out if it has no text.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = _get_content_at_path(record, self.path)
        if self.addition:
            addition = F.nullif(_get_content_at_path(record, self.addition), F.lit(""))
            text = F.concat_ws("\n\n", text, addition)
        turns = F.array(_make_turn_struct(F.lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageListSpec:
    """A list of turns at `path`, each with a `role` and a `text` field. `aliases` renames roles."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        aliases = F.create_map(
            *(F.lit(name) for pair in self.aliases.items() for name in pair)
        )

        def converted(message: Column) -> Column:
            role = _get_text_at_path(message, self.role)
            role = F.coalesce(aliases[role], role) if self.aliases else role
            return _make_turn_struct(role, _get_content_at_path(message, self.text))

        return F.transform(
            _parse_array_items(_get_value_at_path(record, self.path)), converted
        )


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

_SYSTEM_TURN = TurnSpec("system", "system", optional=True)

# A record takes the first layout whose required paths it has.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, MessageListSpec("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "dialogue": [
        _SYSTEM_TURN,
        MessageListSpec("dialogue.turns", "author.role", "text"),
    ],
    "instruction": [
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "input"),
        TurnSpec("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "context"),
        TurnSpec("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ],
    "response": [
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "response"),
    ],
    "question": [
        _SYSTEM_TURN,
        TurnSpec("user", "question"),
        TurnSpec("assistant", "answer"),
    ],
}


def collect_turns(rows: DataFrame, max_turns: int | None = None) -> DataFrame:
    """`conv_id, turns` from a table with one `conv_id, turn, role, text` row for each turn.

    Turns go by number with nulls last, then by role and text, in which null is ''. Repeated rows
    are repeated turns, rows without an id form one conversation, and other columns are ignored.

    A conversation becomes one row. With `max_turns` it is cut into consecutive parts of that many
    turns, so that no task holds all of it; its `conv_id` is then a struct of `conv_id, part`.
    """
    order = [F.isnull("turn"), "turn", "role", "text"]
    rows = rows.select("conv_id", "turn", or_blank("role"), or_blank("text"))
    if max_turns:
        rows = order_groups(rows, ["conv_id"], order).numbered("place").rows
        part = F.floor((F.col("place") - 1) / max_turns).alias("part")
        rows = rows.withColumn("conv_id", F.struct("conv_id", part))
    ordered = F.sort_array(F.collect_list(F.struct(*order)))
    turns = F.transform(ordered, lambda row: _make_turn_struct(row.role, row.text))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def to_messages_record(turns: Column) -> Column:
    """A list of turns as a record in the layout `messages`."""
    messages = turns.cast("ARRAY<STRUCT<role: STRING, content: STRING>>")
    return F.to_json(F.struct(messages.alias("messages")))


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """`conv_id, fingerprint, layout, turns` for each row of `conv_id` and a JSON text `record`.

    `turns` is a list of `role, text`, with null as ''. Content that is a list of parts gives the
    strings and `text` fields among them, one on each line; any other value that is no string stands
    for its JSON text. The fingerprint covers the paths that some layout requires, so neither the
    order of keys nor further fields change it.

    A record that is null, is not JSON or fits no layout keeps its row, with a null `layout` and
    null `turns`. Every row is converted alone and whole, whether its id is null or repeated. Other
    columns are ignored, and no rows give no rows. `records` is computed once.
    """
    required = {
        name: [path for part in parts for path in part.required_paths]
        for name, parts in layouts.items()
    }
    telling = sorted({path for paths in required.values() for path in paths})
    depth = max(1 + path.count(".") + path.count("[]") for path in telling)

    record = prevent_inlining(
        mark_ambiguous_strings(F.ltrim("record", F.lit(" \t\r\n")))
    ).alias("record")
    paths = F.array_intersect(
        F.lit(telling), extract_field_paths(F.col("record"), depth)
    )
    shaped = records.select("conv_id", record).withColumn(
        "paths", prevent_inlining(paths)
    )
    shaped = materialize_and_clean_shuffles(
        shaped.withColumn("fingerprint", F.xxhash64("paths"))
    )

    def fits(name: str) -> Column:
        return F.size(F.array_except(F.lit(required[name]), "paths")) == 0

    layout = F.coalesce(*(F.when(fits(name), name) for name in layouts)).alias("layout")
    schemas = (
        shaped.select("fingerprint", "paths").distinct().select("fingerprint", layout)
    )
    schemas, count = materialize_with_count(schemas)

    def converted(name: str) -> Column:
        turns = F.concat(*(part.turns(F.col("record")) for part in layouts[name]))
        return F.when(F.col("layout") == name, turns)

    selected = lookup_join(shaped, schemas, "fingerprint", count, spread_by="conv_id")
    turns = F.coalesce(*map(converted, layouts)).alias("turns")
    return selected.select("conv_id", "fingerprint", "layout", turns)


def extract_field_paths(record: Column, depth: int) -> Column:
    """The distinct paths of at most `depth` steps in JSON text, such as `messages[].role`."""

    def node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def children(parent: Column) -> Column:
        def member(entry: Column) -> Column:
            return node(F.concat_ws(".", parent.path, entry.key), entry.value)

        fields = F.map_entries(
            _parse_object_fields(parent.value, "MAP<STRING, STRING>")
        )
        items = _parse_array_items(parent.value)
        of_object = F.transform(fields, member)
        of_list = F.transform(
            items, lambda item: node(F.concat(parent.path, F.lit("[]")), item)
        )
        return coalesce_empty_array(
            F.coalesce(of_object, F.when(F.isnotnull(parent.path), of_list))
        )

    def descend(walk: Column, _: Column) -> Column:
        paths = F.array_union(walk.paths, walk.nodes.path)
        nodes = F.flatten(F.transform(walk.nodes, children))
        return F.struct(paths.alias("paths"), nodes.alias("nodes"))

    top = children(node(F.lit(None).cast("string"), record))
    start = F.struct(F.array().cast("ARRAY<STRING>").alias("paths"), top.alias("nodes"))
    steps = F.array_repeat(F.lit(0), depth - 1)
    return F.aggregate(
        steps, start, descend, lambda end: F.array_union(end.paths, end.nodes.path)
    )


def _parse_object_fields(value: Column, schema: str) -> Column:
    """One level of a JSON object, with the objects and lists inside it left as text."""
    return F.when(
        value.startswith("{"), F.from_json(value, schema, UNLIMITED_JSON_OPTIONS)
    )


def _parse_array_items(value: Column) -> Column:
    return F.when(
        value.startswith("["),
        F.from_json(value, "ARRAY<STRING>", UNLIMITED_JSON_OPTIONS),
    )


def _get_value_at_path(value: Column, path: str) -> Column:
    for key in path.split("."):
        value = let(value, partial(_parse_object_fields, schema=f"`{key}` STRING"))[key]
    return value


def _get_text_at_path(value: Column, path: str) -> Column:
    return or_blank(let(_get_value_at_path(value, path), text_field))


def _get_content_at_path(value: Column, path: str) -> Column:
    def of_part(part: Column) -> Column:
        written = F.when(
            part.startswith("{"), _get_value_at_path(part, "text")
        ).otherwise(part)
        return let(written, text_field)

    def text(content: Column) -> Column:
        of_parts = F.array_join(F.transform(_parse_array_items(content), of_part), "\n")
        return F.coalesce(of_parts, text_field(content), F.lit(""))

    return let(_get_value_at_path(value, path), text)


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
