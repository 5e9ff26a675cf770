"""Weighted isotonic regression on a 2D grid, non-increasing along both axes.

Within a set of cells, those fitted above the set's mean form the staircase (lower set) with the
largest weighted sum of deviations from that mean. Recursively partitioning on that staircase gives
the exact fit (Spouge, Wan and Wilbur, "Least Squares Isotonic Regression in Two Dimensions",
JOTA 2003).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def fit_decreasing_isotonic(
    cells: DataFrame,
    by: list[str],
    axes: tuple[str, str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Fit one grid per `by` group and add the fitted values as `output_col`.

    Fitted values are non-increasing along both axes. Cells may be missing, and weights must be
    positive. Each grid is fitted in a single task, so pass aggregates rather than raw rows.
    """

    def fit_grid(grid: pa.Table) -> pa.Table:
        columns = (grid[name].to_numpy() for name in (*axes, value_col, weight_col))
        return grid.append_column(output_col, pa.array(fit_cells(*columns)))

    schema = cells.withColumn(output_col, F.lit(None).cast("double")).schema
    return cells.groupBy(by).applyInArrow(fit_grid, schema)


def fit_cells(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the fitted values for a single grid, given the coordinates of its cells."""
    fitted = np.empty(len(values))
    stack = [np.arange(len(values))]
    while stack:
        indices = stack.pop()
        fitted[indices] = mean = np.average(values[indices], weights=weights[indices])
        gains = weights[indices] * (values[indices] - mean)
        is_above = _find_max_gain_staircase(rows[indices], columns[indices], gains)
        if is_above.any() and not is_above.all():
            stack += indices[is_above], indices[~is_above]
    return fitted


def _find_max_gain_staircase(
    rows: np.ndarray, columns: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the staircase with the highest total gain.

    A staircase takes a prefix of rows from each column, never longer than the previous column's.
    """
    rows, columns = (
        np.unique(axis, return_inverse=True)[1] for axis in (rows, columns)
    )
    best_gain = np.zeros((columns.max() + 1, rows.max() + 2))
    best_gain[columns, rows + 1] = gains
    best_gain = best_gain.cumsum(1)
    for column in range(1, len(best_gain)):
        best_gain[column] += np.maximum.accumulate(best_gain[column - 1, ::-1])[::-1]

    heights = np.empty(len(best_gain), int)
    min_height = 0
    for column in reversed(range(len(best_gain))):
        heights[column] = min_height = (
            min_height + best_gain[column, min_height:].argmax()
        )
    return rows < heights[columns]
