"""Tests for invariants shared by all jobs."""

from pathlib import Path

import pytest

from scorebook.plans.catalogue import JOBS

# These jobs summarize whole tables, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "table_export": 47,
    "table_profile": 47,
    "warehouse_compact": 4,
    "warehouse_vacuum": 4,
    "approx_distinct_matchups": 1,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_every_job_has_docstring_and_readme_entry():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert job.__doc__ and f"`{name}`" in readme, name
