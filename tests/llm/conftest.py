import pytest

from tests.llm.support import make_documents_df, random_text


@pytest.fixture
def small_batches(configure):
    """Split small tables across many Arrow batches and partitions, and disable broadcast joins."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def odd_rows():
    """Edge cases: nulls, empty and very long texts, a duplicate row, and an ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, random_text(4, 30)),
        (4, random_text(4, 30)),
        (5, random_text(5, 40)),
        (5, random_text(6, 40)),
        (None, random_text(7, 25)),
        (-8, "🏏 é中\x00 1 2"),
        (9, random_text(9, 30_000)),
    ]


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])
