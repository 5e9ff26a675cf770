"""Exact column-level profiling for tables that are too large to inspect directly."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import alias_columns, or_zero
from scorebook.operators.parts import PART, Parts
from scorebook.schemas import STORED_TABLES
from scorebook.sources.tables import Tables

TYPES_BY_SLOT = {
    "text": ("string",),
    "whole": ("bigint", "int"),
    "fraction": ("double",),
}
KEYS_PER_PARTITION = 500_000


def table_profile(tables: Tables, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Return each column's row, null, default ('' or 0), distinct and mode counts, and min/max."""
    counts = ["row_count", "null_count", "default_count", "distinct_count", "top_count"]
    ranges = ["min_text", "max_text", "min_number", "max_number"]
    return _compute_statistics(tables, names, tables).select(
        "table_name", "column_name", *counts, *ranges
    )


def column_profile(
    tables: Tables, names: Iterable[str] = STORED_TABLES, sized_by: Tables | None = None
) -> DataFrame:
    """Return per-column counts for reconciling a copy with its source.

    `sized_by` can supply tables of similar size that are cheaper to count. It is only used to
    choose the number of partitions.
    """
    counts = ["row_count", "null_count", "empty_count", "distinct_count", "total_chars"]
    statistics = _compute_statistics(tables, names, sized_by or tables)
    return statistics.select("table_name", "column_name", "column_no", *counts)


def _compute_statistics(
    tables: Tables, names: Iterable[str], sized_by: Tables
) -> DataFrame:
    partitioners = {
        name: Parts.for_rows(sized_by.read(name), KEYS_PER_PARTITION) for name in names
    }
    profiles = (
        _profile_table(name, tables.read(name), partitioners[name])
        for name in partitioners
    )
    return reduce(DataFrame.unionByName, profiles)


def _build_typed_cell(column_no: int, name: str, data_type: str) -> Column:
    """Wrap a value in a struct with a slot per type, so one aggregation can count all columns."""
    null_slots = {
        slot: F.lit(None).cast(types[0]) for slot, types in TYPES_BY_SLOT.items()
    }
    value_slot = {
        slot: F.col(name).cast(types[0])
        for slot, types in TYPES_BY_SLOT.items()
        if data_type in types
    }
    return F.struct(
        F.lit(column_no).alias("column_no"), *alias_columns(null_slots | value_slot)
    )


def _value_counts(df: DataFrame, partitioner: Parts) -> DataFrame:
    """Return each column's distinct values with their frequency in `times`."""
    key_cell, *other_cells = (
        _build_typed_cell(column_no, *column)
        for column_no, column in enumerate(df.dtypes, 1)
    )
    # The first column is the primary key. Partial aggregation before the shuffle would not reduce
    # it, and would make each task hold an entry for every row it reads.
    keys = partitioner.deal(df, df.columns[0]).select(PART, F.inline(F.array(key_cell)))
    counts = (
        cells.groupBy(cells.columns).agg(F.count("*").alias("times")).drop(PART)
        for cells in (keys, df.select(F.inline(F.array(*other_cells))))
    )
    return reduce(DataFrame.unionByName, counts)


def _profile_table(table: str, df: DataFrame, partitioner: Parts) -> DataFrame:
    value_counts = _value_counts(df, partitioner)
    frequency, text = F.col("times"), F.col("text")
    number = F.coalesce(F.col("whole").cast("double"), "fraction")
    is_null = text.isNull() & number.isNull()
    counts = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(is_null, frequency)),
        "empty_count": F.sum(F.when(text == "", frequency)),
        "default_count": F.sum(F.when((text == "") | (number == 0), frequency)),
        "distinct_count": F.count_if(~is_null),
        "top_count": F.max(F.when(~is_null, frequency)),
        "total_chars": F.sum(F.length(text) * frequency),
    }
    ranges = {
        "min_text": F.min(text),
        "max_text": F.max(text),
        "min_number": F.min(number),
        "max_number": F.max(number),
    }
    statistics = value_counts.groupBy("column_no").agg(*alias_columns(counts | ranges))
    column_positions = df.sparkSession.range(1).select(F.posexplode(F.lit(df.columns)))
    columns = column_positions.selectExpr("col AS column_name", "pos + 1 AS column_no")
    return columns.join(statistics, "column_no", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "column_no",
        *map(or_zero, counts),
        *ranges,
    )
