"""From raw documents to token ids: filter by language, deduplicate, decontaminate, mask, encode.

Each stage takes a SparkSession, the output of the previous stage, and the table directory.
All but the last preserve their input columns, including extra columns of any name. Texts are
never truncated, and an empty input produces an empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import bpe, decontamination, jaccard, jobs, language, pii
from scorebook.llm.corpus import read_table
from scorebook.operators.scratch import run_materialized_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the trained languages.

    This removes null and empty texts, other languages and junk. Rows with a null `lang` are
    excluded from training and assigned the predicted language. If `lang` is null in every row, all
    texts containing a letter are kept. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language_score(docs, jobs.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and only one of several identical rows is kept. Null and blank texts are
    never treated as duplicates, so they are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and PII with placeholder tags, and recompute `n_chars`.

    All rows are kept, including duplicates. A null text stays null and gets a null `n_chars`.
    """
    masked_df = pii.mask_personal_data(docs, secrets_too=True)
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text.

    Every row is encoded, even if its id is null or duplicated. A null or empty text has no tokens.
    """
    encoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), jobs.load_multilingual_vocabulary()
    )
    return encoded_df.select("doc_id", *jobs.token_digests(), "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_materialized_steps(read_table(spark, sf_dir, "documents"), steps)
