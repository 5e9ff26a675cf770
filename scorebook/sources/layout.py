"""Validate a JSON body parsed by the tokenizer against the declared document schema.

The values match what Spark's parser returns after `mark_ambiguous_strings`, so the same column
expressions convert the output of either parser into rows.
"""

import json
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from scorebook.functions.json import STRING_MARKER
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.schemas import EXTRA_KINDS
from scorebook.sources.tokens import (
    MalformedJsonError,
    JsonNumber,
    get_minified_source,
    get_json_type,
    parse_json,
)

register_pickle_by_value(__name__)

ERROR_FIELDS = {"status": pa.string(), "place": pa.string(), "problem": pa.string()}
EXCERPT_CHARS = 20
NEEDS_MARKER_PATTERN = re.compile(rf"[{STRING_MARKER}\[{{0-9-]|(?:true|false)\Z")


class _DocumentError(Exception):
    """Raised when a body is not a valid document. `args` holds the values of `ERROR_FIELDS`."""


def parse_with_tokenizer(body: Column, schema_ddl: str) -> Column:
    """Parse a JSON body against a DDL schema into a `status, place, problem, document` struct.

    The status is `ok`, `malformed`, `not_object` or `mistyped`. On failure, `place` and `problem`
    give the location and description of the first error.
    """
    layout = to_arrow_type(StructType.fromDDL(schema_ddl))
    result_type = pa.struct({**ERROR_FIELDS, "document": layout})
    parse = partial(_parse_body, layout, _schema_depth(layout))

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array([parse(body.as_py())], result_type)
            for bodies in batches
            for body in bodies
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each field used.
    return F.arrow_udf(
        parse_batches, from_arrow_type(result_type)
    ).asNondeterministic()(body.cast("binary"))


def _parse_body(layout: pa.StructType, depth: int, body: bytes) -> dict:
    try:
        text = _decode_utf8(body)
        return {
            "status": "ok",
            "document": _conform_to_schema(
                _parse_object(text, depth), layout, "$", text
            ),
        }
    except _DocumentError as error:
        return dict(zip(ERROR_FIELDS, error.args))


def _decode_utf8(body: bytes) -> str:
    try:
        return body.decode()
    except UnicodeDecodeError as error:
        raise _DocumentError(
            "malformed", _format_position(body[: error.start].decode()), "not UTF-8"
        )


def _parse_object(text: str, depth: int) -> dict:
    try:
        value = parse_json(text, depth)
    except MalformedJsonError as error:
        excerpt = text[error.offset : error.offset + EXCERPT_CHARS]
        message = f"unexpected {excerpt!r}" if excerpt else "unexpected end"
        raise _DocumentError(
            "malformed", _format_position(text[: error.offset]), message
        )
    if not isinstance(value, dict):
        raise _DocumentError(
            "not_object", "$", f"{get_json_type(value)} instead of object"
        )
    return value


def _conform_to_schema(
    value: object, data_type: pa.DataType, path: str, text: str
) -> object:
    if value is None:
        return None
    if data_type == pa.string():
        return _convert_loosely_typed(value, path.rpartition(".")[2], text)

    expected_type = _expected_json_type(data_type)
    if not (
        _is_int(value)
        if expected_type == "int"
        else get_json_type(value) == expected_type
    ):
        raise _DocumentError(
            "mistyped", path, f"{get_json_type(value)} instead of {expected_type}"
        )
    if pa.types.is_struct(data_type):
        return {
            field.name: _conform_to_schema(
                value.get(field.name), field.type, f"{path}.{field.name}", text
            )
            for field in data_type
        }
    if pa.types.is_map(data_type):
        return [
            (_encode_with_marker(key, text), _encode_with_marker(member, text))
            for key, member in value.items()
        ]
    if pa.types.is_list(data_type):
        element_type = data_type.value_type
        return [
            _conform_to_schema(item, element_type, f"{path}[{i}]", text)
            for i, item in enumerate(value)
        ]
    return int(value) if expected_type == "int" else float(value)


def _convert_loosely_typed(value: object, field_name: str, text: str) -> bytes | None:
    """Encode a field that may have any JSON type, keeping only the parts used during loading."""
    if field_name == "extras":
        counts = value if isinstance(value, dict) else {}
        kinds = (kind for kind in EXTRA_KINDS.values() if _is_int(counts.get(kind)))
        return json.dumps({kind: int(counts[kind]) for kind in kinds}).encode()
    if field_name == "batter" and not isinstance(value, str):
        value = value.get("name") if isinstance(value, dict) else None
    return _encode_with_marker(value, text)


def _encode_with_marker(value: object, text: str) -> bytes | None:
    if value is None:
        return None
    serialized = value if isinstance(value, str) else get_minified_source(value, text)
    if isinstance(value, list) and serialized == "[]":
        return None
    # An escape sequence can produce an unpaired surrogate. Replace it with "?", as Spark does.
    return (
        STRING_MARKER + serialized
        if NEEDS_MARKER_PATTERN.match(serialized)
        else serialized
    ).encode(errors="replace")


def _is_int(value: object) -> bool:
    return (
        isinstance(value, JsonNumber)
        and value.is_integer()
        and -(2**31) <= value < 2**31
    )


def _expected_json_type(data_type: pa.DataType) -> str:
    if pa.types.is_struct(data_type) or pa.types.is_map(data_type):
        return "object"
    return (
        "array"
        if pa.types.is_list(data_type)
        else "int" if data_type == pa.int32() else "number"
    )


def _schema_depth(data_type: pa.DataType) -> int:
    """Return the nesting depth to parse. Leaves count, as a loosely typed one may be an object."""
    child_depths = (
        _schema_depth(data_type.field(i).type) for i in range(data_type.num_fields)
    )
    return 1 + max(child_depths, default=0)


def _format_position(prefix: str) -> str:
    line = prefix.count("\n") + 1
    column = len(prefix) - prefix.rfind("\n")
    return f"line {line}, column {column}"
