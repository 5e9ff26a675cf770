"""Schema drift profiling: the JSON paths and value types that occur in incoming files."""

import heapq
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.shipping import register_pickle_by_value
from scorebook.sources.documents import DOCUMENT_SUFFIX

register_pickle_by_value(__name__)

# The keys of this object are people's names, not schema fields.
PEOPLE_PATH = "$.info.registry.people"

# Matches a string literal, a run without quotes or brackets, or any other single character.
JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[^"\[\]{}]+|.', re.DOTALL)
OUTPUT_BATCH_BYTES = 4 << 20

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

FIELD_COUNTS_DDL = "file_id BIGINT, field_path STRING, kind STRING, value_count BIGINT"
FIELD_COUNTS_ARROW_TYPE = pa.struct(
    {
        "file_id": pa.int64(),
        "field_path": pa.string(),
        "kind": pa.string(),
        "value_count": pa.int64(),
    }
)


def profile_json_fields(files_df: DataFrame) -> DataFrame:
    """Count values and files per JSON path and type, over all `.json` files containing an object.

    Paths look like `$.innings[].overs[].over`. Fields that the load ignores or rejects are included,
    and their nesting depth is not known in advance, so each file is traversed in Python.
    """
    json_files_df = files_df.where(F.col("path").endswith(DOCUMENT_SUFFIX))
    bodies_df = json_files_df.select("file_id", F.col("body").cast("binary")).dropna()
    # Deduplicate after counting: duplicate files produce identical counts, which are far cheaper
    # to shuffle than the file bodies.
    field_counts_df = bodies_df.mapInArrow(
        _count_fields_per_file, FIELD_COUNTS_DDL
    ).distinct()
    return field_counts_df.groupBy("field_path", "kind").agg(
        F.sum("value_count").alias("value_count"),
        F.count("*").alias("file_count"),
        F.min("file_id").alias("first_file_id"),
    )


def _count_fields_per_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_size = [], 0
    for batch in batches:
        for file_id, body in zip(batch["file_id"].to_pylist(), batch["body"]):
            for path, value_type, count in _count_values_by_path(
                _parse_json_object(body.as_py())
            ):
                rows.append(
                    (
                        file_id,
                        path.encode(errors="replace"),
                        JSON_TYPE_NAMES[value_type],
                        count,
                    )
                )
                if (buffered_size := buffered_size + len(path)) >= OUTPUT_BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, FIELD_COUNTS_ARROW_TYPE)
                    )
                    rows, buffered_size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, FIELD_COUNTS_ARROW_TYPE))


def _parse_json_object(body: bytes) -> dict:
    try:
        try:
            value = _parse_with_placeholders(body.decode())
        except RecursionError:
            value = _parse_json_iteratively(body.decode())
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _parse_with_placeholders(text: str, nested_values: Sequence = ()) -> object:
    """Parse JSON, replacing each `NaN` placeholder with the next item of `nested_values`."""
    remaining = list(reversed(nested_values))

    def resolve_placeholder(constant: str) -> object:
        if not remaining:
            raise ValueError(f"{constant} is not JSON")
        return remaining.pop()

    return json.loads(text, parse_int=float, parse_constant=resolve_placeholder)


def _parse_json_iteratively(text: str) -> object:
    """Parse each array and object separately as it closes, using placeholders for nested ones."""
    stack = [([], [])]
    for token in JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, nested_values = stack.pop()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(
                _parse_with_placeholders("".join(tokens), nested_values)
            )
    tokens, nested_values = stack[-1]
    return _parse_with_placeholders("".join(tokens), nested_values)


def _count_values_by_path(document: dict) -> Iterator[tuple[str, type, int]]:
    """Yield `(path, type, count)`, grouping values by path to avoid building a path per value.

    Shorter paths are visited first, so different key sequences that produce the same path string
    are counted together.
    """
    values_by_path = {"$": [document]}
    path_heap = [(1, "$")]
    while path_heap:
        _, path = heapq.heappop(path_heap)
        values = values_by_path.pop(path)
        if path != "$":
            yield from (
                (path, value_type, count)
                for value_type, count in Counter(map(type, values)).items()
            )
        for child_path, child_values in _iter_children(path, values):
            if child_path not in values_by_path:
                heapq.heappush(path_heap, (len(child_path), child_path))
            values_by_path.setdefault(child_path, []).extend(child_values)


def _iter_children(path: str, values: list) -> Iterator[tuple[str, list]]:
    values_by_key, array_items = {}, []
    for value in values:
        if type(value) is dict:
            for key, field_value in value.items():
                values_by_key.setdefault(key, []).append(field_value)
        elif type(value) is list:
            array_items.extend(value)
    for key, child_values in values_by_key.items():
        yield f"{path}.{'*' if path == PEOPLE_PATH else key}", child_values
    if array_items:
        yield f"{path}[]", array_items
