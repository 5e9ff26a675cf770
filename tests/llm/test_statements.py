"""Test that jobs with an equivalent SQL query return the same schema and rows as that query."""

import duckdb
import pytest

from scorebook.llm import jobs, statements
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (jobs.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES_SQL),
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, tiny_dir, job, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{tiny_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement).to_arrow_table()
    result_df = job(spark, tiny_dir)
    assert len(expected) and result_df.dtypes == spark.createDataFrame(expected).dtypes
    assert_same_rows(result_df, expected.to_pylist())
