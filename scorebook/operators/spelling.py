"""Fuzzy matching of strings within a Levenshtein distance of two, without a cross join.

Each string is split into segments. Two edits affect at most two segments, so for some pair of
segments the prefix before them, the substring between them and the suffix after them are unchanged.
Those three parts form a blocking key to join on. The number of keys per string does not depend on
its length, and there are no false negatives. This extends the partition filter of Li, Deng, Wang
and Feng, "Pass-Join", VLDB 2011.
"""

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.skew import get_shuffle_partitions

MAX_EDITS = 2
SEGMENTS = 8


def find_fuzzy_matches(queries_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return `query, known, distance` for all string pairs with an edit distance of at most two.

    `queries_df` must have a `query` column and `known_df` a `known` column. An edit inserts,
    deletes or substitutes one code point.
    """
    segment_pairs = list(combinations(range(SEGMENTS), MAX_EDITS))
    index_df = _with_blocking_keys(
        known_df, "known", [(*pair, 0, 0) for pair in segment_pairs]
    )
    # Each of the two segments may have lost a character, kept its length or gained a character.
    # Two edits in one segment are covered by pairing it with an adjacent segment.
    length_deltas = list(product((-1, 0, 1), repeat=MAX_EDITS))
    probes_df = _with_blocking_keys(
        queries_df,
        "query",
        [(*pair, *deltas) for pair in segment_pairs for deltas in length_deltas],
    )

    distance = F.levenshtein("query", "known", MAX_EDITS).alias("distance")
    # Force a sort-merge join: size estimates ignore the exploded rows and could trigger a broadcast.
    candidates_df = probes_df.join(index_df.hint("merge"), "key").select(
        "query", "known", distance
    )
    return candidates_df.where(F.col("distance") >= 0).distinct()


def _with_blocking_keys(
    df: DataFrame, text_col: str, edit_cases: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Return one row per distinct string and edit case, with its blocking key in `key`.

    An edit case holds two segment indexes of the known string, followed by the change in each
    segment's length in this string.
    """
    text = F.col(text_col)
    first_segment, second_segment, first_delta, second_delta = (
        F.col("case")[i] for i in range(4)
    )
    known_length = F.length(text) - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * known_length / SEGMENTS).cast("int")

    prefix = F.left(text, segment_start(first_segment))
    middle_start = segment_start(first_segment + 1)
    middle = F.substr(
        text,
        middle_start + first_delta + 1,
        segment_start(second_segment) - middle_start,
    )
    suffix = F.right(text, known_length - segment_start(second_segment + 1))
    blocking_key = F.xxhash64(
        known_length, first_segment, second_segment, prefix, middle, suffix
    )

    cases_array = F.from_json(F.lit(json.dumps(edit_cases)), "ARRAY<ARRAY<INT>>")
    distinct_df = (
        df.select(text_col)
        .distinct()
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    return distinct_df.select(text_col, F.explode(cases_array).alias("case")).select(
        text_col, blocking_key.alias("key")
    )
