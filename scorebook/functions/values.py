"""General-purpose column helpers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_blank(value: ColumnOrName) -> Column:
    """Replace null with an empty string. A column passed by name keeps its name."""
    return _with_default(value, "")


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0. A column passed by name keeps its name."""
    return _with_default(value, 0)


def coalesce_empty_array(values: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the count `part` as a percentage of `total`, rounded half up to two decimals.

    Integer arithmetic keeps rounding ties exact, so 1 of 32 is 3.13 and 23 of 4,000 is 0.58.
    """
    part = as_column(part).cast("bigint")
    total = as_column(total).cast("bigint")
    return F.call_function("div", part * 20_000 + total, total * 2) / 100.0


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def prevent_inlining(value: Column) -> Column:
    """Stop the optimizer from inlining a projected column into downstream filters and aggregates.

    This works by wrapping the value in a generator. A `select` can contain only one generator.
    """
    return F.explode(F.array(value))


def let(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _with_default(value: ColumnOrName, default: str | int) -> Column:
    filled = F.coalesce(value, F.lit(default))
    return filled.alias(value) if isinstance(value, str) else filled
