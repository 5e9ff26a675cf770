"""Helpers for writing, reading and comparing tables independently of the library under test."""

import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scorebook.schemas import STORED_TABLES, TABLES

PRIMITIVE_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
FIELDERS_TYPE = pa.list_(pa.struct({"name": pa.string()}))
NESTED_COLUMNS = {
    "runs": pa.struct(dict.fromkeys(["batter", "total"], pa.int32())),
    "extras": pa.struct(
        dict.fromkeys(["wides", "noballs", "byes", "legbyes", "penalty"], pa.int32())
    ),
    "wickets": pa.list_(
        pa.struct(
            {"kind": pa.string(), "player_out": pa.string(), "fielders": FIELDERS_TYPE}
        )
    ),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLES.items():
        schema = pa.schema(
            {c: PRIMITIVE_TYPES.get(t) or NESTED_COLUMNS[c] for c, t in columns.items()}
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def group_rows(rows: list[dict], *columns: str) -> dict:
    """Group rows by `columns`. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def assert_same_rows(df, expected: list) -> None:
    """Assert row equality, ignoring order. Expected rows are tuples or dicts with `df`'s columns."""
    expected_rows = [
        r if isinstance(r, tuple) else tuple(r[c] for c in df.columns) for r in expected
    ]
    actual_rows = _sort_rows(collect_tuples(df))
    expected_rows = _sort_rows(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_stored_tables_match(tables, expected_load) -> None:
    """Assert that the four stored tables match their declared schemas and the reference load."""
    for name, columns in STORED_TABLES.items():
        assert tables.read(name).dtypes == [
            (c, dtype.lower()) for c, dtype in columns.items()
        ]
        assert_same_rows(tables.read(name), expected_load.table(name))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    rows = [tuple(map(strip_timezone, row)) for row in rows]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b
