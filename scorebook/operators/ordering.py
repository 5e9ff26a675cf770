"""Skew-tolerant running aggregates, lag/lead and top-N within groups of any size."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from scorebook.functions.values import ColumnOrName, as_column, alias_columns, or_zero
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import SALT_COUNT_COL, HotKeys

SLICE_COL = "_slice"
ROW_COL = "_row"
POSITION_COL = "_position"
SPLITTABLE_TYPES = (NumericType, StringType)


def top_n_per_group(
    df: DataFrame,
    by: list[str],
    order: list[ColumnOrName],
    limit: int = 1,
    rank_col: str = "",
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `rank_col` if given.

    Spark applies the limit within each input partition before the shuffle, so a large group is
    never sent to a single task in full.
    """
    ranked = df.withColumn(
        POSITION_COL, F.row_number().over(Window.partitionBy(by).orderBy(order))
    )
    top_rows = ranked.where(F.col(POSITION_COL) <= limit)
    return (
        top_rows.withColumnRenamed(POSITION_COL, rank_col)
        if rank_col
        else top_rows.drop(POSITION_COL)
    )


def order_groups(
    df: DataFrame,
    by: list[str],
    order: list[ColumnOrName],
    sized_by: DataFrame | None = None,
) -> "OrderedGroups":
    """Sort each group of `df` by `order`, which must uniquely identify rows within a group.

    A window function processes a whole group in one task. Groups too large for that are
    range-partitioned into consecutive slices instead, as is the whole table if `by` is empty.

    `sized_by` is an optional DataFrame for estimating group sizes. It should be cheaper to count
    and its groups must be no smaller, such as the table `df` was filtered or aggregated from.
    """
    if not by:
        return OrderedGroups([_SlicedGroups.cut(df, by, order)])
    hot_keys = HotKeys.of(df if sized_by is None else sized_by, by)
    if not hot_keys:
        return OrderedGroups([_WholeGroups(df, by, order)])
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, SPLITTABLE_TYPES)
    ]
    marked = hot_keys.mark(
        df.withColumn(ROW_COL, F.xxhash64(*by, *hash_cols)), by, ROW_COL
    ).drop(ROW_COL)
    regular_df, skewed_df = (
        marked.where(condition).drop(SALT_COUNT_COL)
        for condition in (f"{SALT_COUNT_COL} = 1", f"{SALT_COUNT_COL} > 1")
    )
    return OrderedGroups(
        [_WholeGroups(regular_df, by, order), _SlicedGroups.cut(skewed_df, by, order)]
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups. Chain methods to add columns, then read the result from `rows`."""

    _parts: "list[_WholeGroups | _SlicedGroups]"

    @property
    def rows(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (part.rows.drop(SLICE_COL, ROW_COL) for part in self._parts),
        )

    def where(self, condition: Column) -> "OrderedGroups":
        return OrderedGroups(
            [replace(p, rows=p.rows.where(condition)) for p in self._parts]
        )

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.running_sum(**{name: F.lit(1)})

    def running_sum(self, **values: ColumnOrName) -> "OrderedGroups":
        """Add cumulative sums of integer or boolean columns, including the current row."""
        addends = {
            name: or_zero(as_column(value).cast("bigint"))
            for name, value in values.items()
        }
        return OrderedGroups(
            [part.running(addends, F.sum, _add_offset) for part in self._parts]
        )

    def running_max(self, **values: ColumnOrName) -> "OrderedGroups":
        """Add cumulative maximums, including the current row and ignoring nulls."""
        return OrderedGroups(
            [part.running(values, F.max, F.greatest) for part in self._parts]
        )

    def lag(self, offset: int = 1, **values: ColumnOrName) -> "OrderedGroups":
        """Add values from `offset` rows earlier (later if negative), or null if out of range."""
        return OrderedGroups([part.lag(values, offset) for part in self._parts])


@dataclass(frozen=True)
class _WholeGroups:
    """Groups that fit in one task and can use standard window functions."""

    rows: DataFrame
    by: list[str]
    order: list[ColumnOrName]

    def running(
        self, values: dict, aggregate: Callable, combine: Callable
    ) -> "_WholeGroups":
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_cols = {
            name: aggregate(value).over(running_window)
            for name, value in values.items()
        }
        return replace(self, rows=self.rows.withColumns(new_cols))

    def lag(self, values: dict, offset: int) -> "_WholeGroups":
        window = self._window()
        new_cols = {
            name: F.lag(value, offset).over(window) for name, value in values.items()
        }
        return replace(self, rows=self.rows.withColumns(new_cols))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(self.by).orderBy(self.order)


@dataclass(frozen=True)
class _SlicedGroups:
    """Range-partitioned groups, windowed per slice and then corrected across slice boundaries.

    The corrections have only a few rows per slice regardless of table size, so they are broadcast.
    """

    rows: DataFrame
    by: list[str]
    is_written: bool = False

    @classmethod
    def cut(
        cls, df: DataFrame, by: list[str], order: list[ColumnOrName]
    ) -> "_SlicedGroups":
        sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
        position_cols = {
            SLICE_COL: F.spark_partition_id(),
            ROW_COL: F.monotonically_increasing_id(),
        }
        # Range boundaries come from sampling, so materialize to keep them stable in later steps.
        return cls(
            materialize(sorted_df.withColumns(position_cols)), by, is_written=True
        )

    def running(
        self, values: dict, aggregate: Callable, combine: Callable
    ) -> "_SlicedGroups":
        slices = self._pieces()
        slice_totals = slices.rows.groupBy(slices.by).agg(
            F.max(ROW_COL).alias("_last"),
            *alias_columns({n: aggregate(value) for n, value in values.items()}),
        )
        preceding_window = Window.partitionBy(self.by).orderBy(SLICE_COL)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_totals = F.struct(
            *alias_columns(
                {name: aggregate(name).over(preceding_window) for name in values}
            )
        )
        # Only the first group in a slice can continue from an earlier slice.
        carry = F.when(F.count("*").over(preceding_window) > 0, preceding_totals).alias(
            "_carry"
        )
        carries = slice_totals.select(SLICE_COL, "_last", carry).dropna()

        df = slices.running(values, aggregate, combine).rows
        df = df.join(F.broadcast(carries), SLICE_COL, "left")
        row_carry = F.when(F.col(ROW_COL) <= F.col("_last"), F.col("_carry"))
        df = df.withColumns(
            {name: combine(F.col(name), row_carry[name]) for name in values}
        )
        return _SlicedGroups(df.drop("_last", "_carry"), self.by)

    def lag(self, values: dict, offset: int) -> "_SlicedGroups":
        slices = self._pieces()
        heads, tails = (
            top_n_per_group(slices.rows, [SLICE_COL], [direction(ROW_COL)], abs(offset))
            for direction in (F.asc, F.desc)
        )
        # A lag that crosses a slice boundary only involves the first and last rows of the slices.
        boundaries = _WholeGroups(
            heads.union(tails).dropDuplicates([ROW_COL]), self.by, [ROW_COL]
        )
        crossing_rows = (heads if offset > 0 else tails).select(ROW_COL)
        boundary_lags = boundaries.lag(values, offset).rows.join(
            crossing_rows, ROW_COL, "left_semi"
        )
        boundary_lags = boundary_lags.select(ROW_COL, F.struct(*values).alias("_found"))

        df = slices.lag(values, offset).rows.join(
            F.broadcast(boundary_lags), ROW_COL, "left"
        )
        df = df.withColumns(
            {name: F.coalesce(name, F.col("_found")[name]) for name in values}
        )
        return _SlicedGroups(df.drop("_found"), self.by)

    def _pieces(self) -> _WholeGroups:
        # Each step reads its input more than once, so materialize to avoid recomputing earlier steps.
        df = self.rows if self.is_written else materialize(self.rows)
        return _WholeGroups(df, [*self.by, SLICE_COL], [ROW_COL])


def _add_offset(own: Column, earlier: Column) -> Column:
    return own + or_zero(earlier)
