"""Shared corpus helpers: table loading, text sanitization and document keys."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scorebook.functions.values import or_blank
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY_COLUMNS = ["doc_key", "edition"]

ArrayMapper = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as '' and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(or_blank("text"))


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY_COLUMNS`, which identify and order documents even if ids repeat.

    A null `doc_id` sorts last. Different texts with the same id are distinguished by their hash.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return [doc_key.alias("doc_key"), F.hash(or_blank("text")).alias("edition")]


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on id and text, returning the document key columns, `doc_id` and `text`."""
    return documents.select(*document_key(), "doc_id", "text").dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )


def map_arrow_batches(
    value: Column, mapper: ArrayMapper, result_type: pa.DataType
) -> Column:
    """Apply `mapper` to a column as an iterator UDF over each partition's Arrow batches."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return mapper(batches)

    # Marked nondeterministic so the optimizer does not re-evaluate the UDF to filter on its result.
    return F.arrow_udf(map_batches, from_arrow_type(result_type)).asNondeterministic()(
        value
    )


def annotate(
    documents: DataFrame, mapper: ArrayMapper, fields: pa.StructType
) -> DataFrame:
    """Add the `fields` that `mapper` computes from each full text, replacing same-named columns."""
    first_field = fields.names[0]
    mapped_df = documents.withColumn(
        first_field, map_arrow_batches(sanitized_text(), mapper, fields)
    )
    return mapped_df.withColumns(
        {name: F.col(first_field)[name] for name in fields.names}
    )
