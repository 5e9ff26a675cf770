"""Iterative solvers for large sparse linear systems stored as two DataFrames."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import sum_columns
from scorebook.operators.blocks import Block, cached_blocks
from scorebook.operators.neighbourhoods import placed_arcs
from scorebook.operators.scratch import checkpoint_with_metrics, materialize
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import HotKeys

register_pickle_by_value(__name__)

MAX_ITERATIONS = 1_000
STEPS_PER_CHECKPOINT = 10

MESSAGE_DDL = "block int, sender int, message binary, error double"
# Sender id a block uses to pass its state to itself, so the state sorts first among its messages.
STATE_SENDER = -1
CHANGES, TOTALS = np.float32, np.float64


def solve_symmetric(
    equations: DataFrame,
    couplings: DataFrame,
    tolerance: float,
    spectral_radius: float,
    hot_keys: HotKeys,
) -> DataFrame:
    """Return `id, x` such that `diagonal * x + sum(coupling * x[src]) = target` for every `id`.

    `equations` has columns `id, diagonal, target`. `couplings` has columns `src, dst, coupling` and
    lists each entry in both directions; `hot_keys` are its hot keys. The system must be strictly
    diagonally dominant: each equation's absolute couplings must sum to at most `spectral_radius`
    times its diagonal, with `spectral_radius` below 1. Iteration stops once no equation's absolute
    residual exceeds `tolerance` times its diagonal.

    Chebyshev iteration needs no inner products, so several steps can run between checkpoints, and
    its convergence rate depends on `spectral_radius` rather than system size. The couplings are not
    reshuffled (see `blocks`). Most steps send only deltas, in single precision. Before each
    checkpoint, full values are sent in double precision, which removes the accumulated rounding
    error and gives the true residual.
    """
    weights = _chebyshev_weights(spectral_radius)
    message_dtypes = [CHANGES] * (STEPS_PER_CHECKPOINT - 1) + [TOTALS, CHANGES]
    with cached_blocks(equations, couplings, hot_keys) as blocks:
        messages = blocks.empty_mail()
        for _ in range(MAX_ITERATIONS):
            for received, sent in pairwise(message_dtypes):
                messages = blocks.deliver(
                    messages,
                    partial(_relax_block, next(weights), received, sent),
                    MESSAGE_DDL,
                )
            messages, metrics = checkpoint_with_metrics(
                messages, error=F.expr("coalesce(max(error), 0)")
            )
            if metrics["error"] <= tolerance:
                states = messages.where(F.col("sender") == STATE_SENDER)
                schema = f"id {dict(equations.dtypes)['id']}, x double"
                return materialize(blocks.deliver(states, _extract_solution, schema))
    raise ArithmeticError(
        f"no solution within {tolerance} after {MAX_ITERATIONS} checkpoints"
    )


def solve_bipartite(
    equations: DataFrame, couplings: DataFrame, tolerance: float, is_eliminated: Column
) -> DataFrame:
    """Like `solve_symmetric`, but for bipartite couplings and without a spectral radius bound.

    The side matching `is_eliminated`, ideally the larger one, is recovered by back-substitution, so
    the solver iterates only on the other side (the Schur complement).
    """
    retained = equations.where(~is_eliminated)
    eliminated = equations.where(is_eliminated)

    def substitute(side: DataFrame, known: DataFrame, value_col: str) -> DataFrame:
        """Subtract the contribution of the other side's `value_col` from the targets of `side`."""
        terms = matrix.join(known.selectExpr("id AS src", f"{value_col} AS value"))
        return _add_terms_by_id(
            side, terms.selectExpr("dst AS id", "-coupling * value AS target")
        )

    def precondition_and_multiply(state: DataFrame) -> DataFrame:
        preconditioned = state.selectExpr(
            "*", "residual / diagonal AS guess", "residual AS guess_image"
        )
        substituted = substitute(
            eliminated.select("id", "diagonal"), preconditioned, "guess"
        )
        terms = matrix.join(
            substituted.selectExpr("id AS src", "target / diagonal AS value")
        )
        return _add_terms_by_id(
            preconditioned,
            terms.selectExpr("dst AS id", "coupling * value AS guess_image"),
        )

    with placed_arcs(couplings) as matrix:
        reduced = substitute(retained, eliminated, "target / diagonal")
        solved = _solve_conjugate_gradient(
            reduced, precondition_and_multiply, tolerance
        )
        back_substituted = substitute(eliminated, solved, "x").selectExpr(
            "id", "target / diagonal AS x"
        )
        return materialize(solved.union(back_substituted))


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield the relaxation weight for each step (Golub and Varga, 1961)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _relax_block(
    weight: float, received: type, sent: type, block: Block
) -> pa.RecordBatch:
    """Run one Chebyshev step on a block and return its new state and outgoing messages.

    The state holds `x`, the next update to `x`, and the sum of each equation's off-diagonal terms.
    `received` and `sent` are the dtypes of the incoming and outgoing messages.
    """
    state, *messages = block.messages
    x = delta = off_diagonal = np.zeros(len(block["target"]))
    if state:
        x, delta, off_diagonal = np.frombuffer(state).reshape(3, -1)
        off_diagonal = block.add_up(messages, received) + (
            off_diagonal if received is CHANGES else 0
        )
    x = x + delta
    scaled_residual = (block["target"] - off_diagonal) / block["diagonal"] - x
    delta = weight * scaled_residual + (weight - 1) * delta

    outgoing = block.send(delta if sent is CHANGES else x + delta, sent)
    return pa.record_batch(
        {
            "block": pa.array([block.number, *outgoing], pa.int32()),
            "sender": pa.array(
                [STATE_SENDER] + [block.number] * len(outgoing), pa.int32()
            ),
            "message": [
                np.stack([x, delta, off_diagonal]).tobytes(),
                *outgoing.values(),
            ],
            "error": [np.abs(scaled_residual).max()] + [None] * len(outgoing),
        }
    )


def _extract_solution(block: Block) -> pa.RecordBatch:
    x, _, _ = np.frombuffer(block.messages[0]).reshape(3, -1)
    return pa.record_batch({"id": block.ids, "x": x}).filter(block["is_original"])


def _solve_conjugate_gradient(
    equations: DataFrame,
    precondition_and_multiply: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve with the Chronopoulos and Gear (1989) variant of preconditioned conjugate gradient.

    This variant lets all inner products be collected as metrics while an iteration is checkpointed.
    `precondition_and_multiply` must add the columns `guess` (the preconditioned residual) and
    `guess_image` (the system matrix times `guess`).
    """
    state = equations.selectExpr(
        "id",
        "double(diagonal) AS diagonal",
        "double(target) AS residual",
        "0D AS x",
        "0D AS direction",
        "0D AS direction_image",
    )
    metric_exprs = {
        "energy": F.expr("sum(residual * guess)"),
        "curvature": F.expr("sum(guess_image * guess)"),
        "error": F.expr("coalesce(max(abs(residual / diagonal)), 0)"),
    }
    alpha = energy = None

    for _ in range(MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            precondition_and_multiply(state), **metric_exprs
        )
        if metrics["error"] <= tolerance:
            return state.select("id", "x")

        beta, curvature = 0.0, metrics["curvature"]
        if alpha is not None:
            beta = metrics["energy"] / energy
            curvature -= beta * metrics["energy"] / alpha
        energy = metrics["energy"]
        alpha = energy / curvature
        state = _advance_state(state, beta, alpha)
    raise ArithmeticError(
        f"no solution within {tolerance} after {MAX_ITERATIONS} iterations"
    )


def _add_terms_by_id(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Add `terms` to the rows of `df` with the same `id`. Aggregating their union avoids a join."""
    combined = df.unionByName(terms, allowMissingColumns=True)
    return combined.groupBy("id").agg(*sum_columns(*combined.drop("id").columns))


def _advance_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = F.col("guess") + beta * F.col("direction")
    direction_image = F.col("guess_image") + beta * F.col("direction_image")
    return state.select(
        "id",
        "diagonal",
        (F.col("residual") - alpha * direction_image).alias("residual"),
        (F.col("x") + alpha * direction).alias("x"),
        direction.alias("direction"),
        direction_image.alias("direction_image"),
    )
