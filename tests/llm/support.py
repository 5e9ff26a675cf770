"""Synthetic text generators and DataFrame helpers for the tests."""

import random

from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qi ro su ta vü wi xo zy".split()
# Russian, Chinese, Arabic, Finnish and gibberish.
FOREIGN_TEXTS = [
    "Это простой русский текст о погоде и о жизни в большом городе.",
    "今天的天气很好，我们一起去公园散步吧。",
    "هذا نص عربي بسيط عن الطقس والحياة اليومية في المدينة",
    "Tämä on yksinkertainen teksti, joka kertoo säästä ja jokapäiväisestä elämästä kaupungissa.",
    "z" * 500,
]


def random_words(
    seed: int, num_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(random_words(seed, num_words, syllables))


def make_documents_df(spark, rows: list[tuple], *extra_columns: str):
    """Create a `doc_id, text` DataFrame, with any extra columns set to the literal 'extra'."""
    return with_extra_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), *extra_columns
    )


def with_extra_columns(df, *names: str):
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def plan_uses_python(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
