"""Test the rain-rule fit against iterative projection and simulations against exact probabilities."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from scorebook.models.simulation import simulate_innings
from scorebook.operators.isotonic import fit_cells
from scorebook.plans import models
from scorebook.statements import statement
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    read_table,
    collect_dicts,
    run_duckdb,
)

CHASE_END_STATES_SQL = f"""
    SELECT inning_id, score, wickets_down, balls_left, target_runs, target_overs, m.overs
    FROM ({statement("reports", "ball_by_ball_state")}) AS state
    JOIN innings AS i ON i.id = inning_id JOIN match_info AS m ON m.id = i.match_id
    WHERE target_runs > 0 AND target_overs > 0
    QUALIFY state.id = max(state.id) OVER (PARTITION BY inning_id)
"""


def hildreth_projection(cells, values, weights):
    """Compute a non-increasing isotonic fit with Hildreth's method.

    Project onto each pairwise constraint in turn, undoing any earlier overcorrection.
    """
    fit = values.copy()
    multipliers = defaultdict(float)
    pairs = [
        (a, b)
        for a, b in product(range(len(cells)), repeat=2)
        if all(cells[a] <= cells[b])
    ]
    for _, (a, b) in product(range(400), pairs):
        step = max(
            (fit[b] - fit[a]) / (1 / weights[a] + 1 / weights[b]), -multipliers[a, b]
        )
        multipliers[a, b] += step
        fit[a] += step / weights[a]
        fit[b] -= step / weights[b]
    return fit


def exact_total_probabilities(pool, overs, size=4_096):
    """Return the exact probability of each total from -size / 2 up, via the generating function."""
    roots = np.exp(-2j * np.pi * np.arange(size // 2 + 1) / size)
    transitions = defaultdict(int)
    for (runs, out, legal), ball_count in pool.items():
        transitions[out, legal] += roots**runs * ball_count / pool.total()
    states, all_out = [1] + [0] * 9, 0
    for _ in range(6 * overs):
        next_states, out_on_illegal = [0] * 11, 0
        for wickets in range(10):
            before_ball = (states[wickets] + out_on_illegal) / (
                1 - transitions[False, False]
            )
            out_on_illegal = before_ball * transitions[True, False]
            next_states[wickets] += before_ball * transitions[False, True]
            next_states[wickets + 1] += before_ball * transitions[True, True]
        states = next_states[:10]
        all_out = all_out + out_on_illegal + next_states[10]
    return np.fft.fftshift(np.fft.irfft(all_out + sum(states), size))


def read_outcome_pools(folder):
    """Return the outcome counts to sample from, keyed by gender, overs, batting team and bowling team."""
    innings = group_rows(
        sorted(read_table(folder, "innings"), key=lambda row: row["id"]), "match_id"
    )
    balls = group_rows(read_table(folder, "deliveries"), "inning_id")
    counts = defaultdict(Counter)
    for match in read_table(folder, "match_info"):
        first_two = innings[match["id"]][:2]
        if (match["overs"] or 0) > 0 and len(
            {inning["team"] for inning in first_two} - {None, ""}
        ) == 2:
            for batting, bowling in (first_two, first_two[::-1]):
                counts[
                    match["gender"] or "",
                    match["overs"],
                    batting["team"],
                    bowling["team"],
                ].update(
                    (
                        b["runs_total"] or 0,
                        b["wicket"] == 1,
                        b["wides"] == b["no_balls"] == 0,
                    )
                    for b in balls[batting["id"]]
                )
    source_keys = {
        a: [b for b in counts if a[:3] == b[:3] or (*a[:2], b[2], a[3]) == b]
        for a in counts
    }
    return {
        key: sum(map(counts.get, sources), Counter())
        for key, sources in source_keys.items()
    }


@pytest.mark.parametrize("seed", range(6))
def test_isotonic_fit_matches_hildreth_projection(seed):
    rng = np.random.default_rng(seed)
    cells = rng.permutation(list(product([0, 1, 2, 5, 9], range(4))))[: 2 * seed + 5]
    values = rng.integers(9, size=len(cells)) - cells.sum(1) * 0.5
    weights = rng.integers(1, 5, len(cells))
    expected = hildreth_projection(cells, values, weights)
    assert fit_cells(*cells.T, values, weights) == pytest.approx(expected, abs=1e-6)


def test_revised_targets(spark, data_dir, store):
    run_expectancy = run_duckdb(
        data_dir, statement("reports", "run_expectancy")
    ).to_pylist()
    grids = group_rows(run_expectancy, "overs")
    for grid in grids.values():
        columns = "overs_done", "wickets_down", "mean_runs_to_come", "balls"
        for cell, fit in zip(
            grid, fit_cells(*(np.array([c[n] for c in grid]) for n in columns))
        ):
            cell["resources"] = float(fit)

    def lookup_resources(overs, balls_left, wickets_down):
        later_cells = [
            c
            for c in grids[overs]
            if c["overs_done"] >= math.floor(overs - balls_left / 6)
        ]
        return max(
            (c["resources"] for c in later_cells if c["wickets_down"] >= wickets_down),
            default=0.0,
        )

    expected = [
        row
        for row in run_duckdb(data_dir, CHASE_END_STATES_SQL).to_pylist()
        if row["overs"] in grids
    ]
    for state in expected:
        full_overs, partial_over = divmod(state["target_overs"], 1)
        at_start = lookup_resources(
            state["overs"], 6 * full_overs + round(10 * partial_over), 0
        )
        at_stop = lookup_resources(
            state["overs"], state["balls_left"], state["wickets_down"]
        )
        state["share_left"] = share = at_stop / at_start if at_start else None
        state["revised_target"] = (
            1 + (state["target_runs"] - 1) * (1 - share) if at_start else None
        )
        can_continue = state["balls_left"] > 0 and state["wickets_down"] < 10
        state["stopped_short"] = can_continue and state["score"] < state["target_runs"]
    assert any(state["stopped_short"] for state in expected)
    assert_same_rows(models.revised_targets(spark, data_dir, store.folder), expected)
    assert_same_rows(store.latest().read("resources"), run_expectancy)


@pytest.mark.parametrize(
    "pool",
    [
        {
            (1, False, True): 5,
            (4, False, True): 1,
            (0, True, True): 3,
            (1, False, False): 2,
        },
        {(2, True, True): 1, (1, True, False): 2, (1, False, False): 9},
        {(6, False, True): 1},
    ],
)
def test_simulated_totals_match_exact_distribution(pool):
    columns = map(
        np.array, zip(*((*outcome, ball_count) for outcome, ball_count in pool.items()))
    )
    outcomes = dict(zip(["runs", "out", "legal", "balls"], columns))
    totals, _ = simulate_innings(outcomes, 4, 40_000, np.random.default_rng(0))
    exact_pmf = exact_total_probabilities(Counter(pool), 4)
    empirical_pmf = np.bincount(
        totals + len(exact_pmf) // 2, minlength=len(exact_pmf)
    ) / len(totals)
    assert np.abs(np.cumsum(empirical_pmf - exact_pmf)).max() < 0.01


def test_simulated_pairings_approximate_exact_probabilities(spark, data_dir):
    pools = {
        k: pool
        for k, pool in read_outcome_pools(data_dir).items()
        if any(o[2] for o in pool)
    }
    actual = group_rows(
        collect_dicts(models.match_simulation(spark, data_dir)),
        *models.simulation.PAIRING_KEY,
    )
    assert actual.keys() == {
        k for k in pools if k[2] < k[3] and (*k[:2], k[3], k[2]) in pools
    }

    within_tolerance = []
    for index, ((gender, overs, a, b), (row,)) in enumerate(sorted(actual.items())):
        team_pools = pools[gender, overs, a, b], pools[gender, overs, b, a]
        assert (row["pool_a"], row["pool_b"]) == tuple(
            pool.total() for pool in team_pools
        )
        if index % (len(actual) // 60 + 1) == 0:
            pmf_a, pmf_b = (
                exact_total_probabilities(pool, overs) for pool in team_pools
            )
            means = [
                pmf @ np.arange(len(pmf)) - len(pmf) // 2 for pmf in (pmf_a, pmf_b)
            ]
            means_match = [row["mean_a"], row["mean_b"]] == pytest.approx(
                means, rel=0.03, abs=1e-6
            )
            within_tolerance.append(
                means_match
                and abs(row["a_wins"] - pmf_a[1:] @ np.cumsum(pmf_b)[:-1]) < 0.05
            )
    assert np.mean(within_tolerance) >= 0.98
