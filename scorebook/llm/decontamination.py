"""Benchmark decontamination: detect benchmark passages in training text.

Every sliding window of words in the benchmark's questions and answers is added to an Aho-Corasick
automaton (see `automaton`), which is built once and broadcast. Each text is normalised and scanned
once, and the matches are mapped back to offsets in the original text.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scorebook.functions.values import let
from scorebook.llm.automaton import Automaton
from scorebook.llm.batches import chunk_by_size, concat_ranges, values
from scorebook.llm.corpus import map_arrow_batches, sanitized_text
from scorebook.operators.scratch import run_materialized_steps
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
# An automaton uses about 20 times as much memory as the text it is built from.
AUTOMATON_TEXT_BYTES = 10 << 20
WINDOWS_PER_CHUNK = 1_000
TEXT_CHARS_AT_ONCE = 2 << 20

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
BYTE_NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# Appended to every normalised text. No window contains it, so a match cannot span two texts.
END_MARKER = b" ."

SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "start_word", "end_word"), pa.int32())
)
OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(SPAN_TYPE),
    }
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its full `text` and the benchmark `fields`.

    Matching is case-insensitive for A to Z only. A window is `window_words` consecutive words of a
    field, or the whole field if it is shorter; a null or wordless field has no windows. Adds:

    - `n_words` and `n_hit`: the total word count, and the number of words inside a matched window;
    - `items`: the `item_id` of each matched window, as sorted, distinct, non-null strings;
    - `spans`: the maximal runs of matched words, as end-exclusive code point and word offsets.

    Rows are processed independently, including duplicates, and empty input gives empty output. A
    null text has no words, and an empty benchmark matches nothing. Other columns pass through
    unless they share a name with an added column.

    The benchmark's size is computed before it is collected. If it exceeds `automaton_text_bytes`,
    it is split into shards and the documents are scanned once per shard, with the same result. Each
    pass frees the copy of the documents materialized by the previous pass.
    """
    scanned_df = _scan_documents(
        documents, benchmark, fields, window_words, automaton_text_bytes
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in documents.drop(*OVERLAP_TYPE.names).columns
    ]
    return scanned_df.select(*passthrough_columns, "overlap.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, for which `find_benchmark_passages` finds no match."""
    scanned_df = _scan_documents(
        documents, benchmark, fields, window_words, automaton_text_bytes
    )
    return scanned_df.where(F.col("overlap.n_hit") == 0).select("row.*")


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    item_text = F.explode(F.array(*map(F.make_valid_utf8, fields))).alias("text")
    items_df = benchmark.select(F.col("item_id").cast("string"), item_text).dropna(
        subset="text"
    )
    items_df = items_df.withColumn(
        "text", F.explode(_pieces(F.col("text"), window_words))
    )
    total_bytes = F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    num_shards = math.ceil((items_df.select(total_bytes).first()[0] or 1) / shard_bytes)

    def scan_shard(shard: int, df: DataFrame) -> DataFrame:
        shard_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        shard_items = shard_df.distinct().collect()
        automaton = _build_automaton([item.text for item in shard_items], window_words)
        # Broadcast plain arrays, which executors can deserialize without this package installed.
        arrays = documents.sparkSession.sparkContext.broadcast(vars(automaton))
        scan = partial(_scan_batches, arrays, [item.item_id for item in shard_items])
        overlap = map_arrow_batches(
            F.struct(sanitized_text().alias("text"), "overlap"), scan, OVERLAP_TYPE
        )
        return df.select("*", "row.text").select("row", overlap.alias("overlap"))

    null_overlap = F.lit(None).cast(from_arrow_type(OVERLAP_TYPE)).alias("overlap")
    # Materialize between passes so that a task never holds two automata in memory.
    *earlier_passes, last_pass = (
        partial(scan_shard, shard) for shard in range(num_shards)
    )
    return last_pass(
        run_materialized_steps(
            documents.select(F.struct("*").alias("row"), null_overlap), earlier_passes
        )
    )


def _pieces(text: Column, window_words: int) -> Column:
    """Split a text into overlapping chunks with the same windows, so any item can be sharded."""

    def chunk_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - window_words + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(WINDOWS_PER_CHUNK))
        length = WINDOWS_PER_CHUNK + window_words - 1
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, length), " ")
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN.pattern), 0), chunk_words)


def _words(texts: Sequence[str]) -> pa.ListArray:
    """Tokenize each text into normalised words, followed by the end marker."""
    normalised = [
        (text.encode().translate(BYTE_NORMALIZATION_TABLE) + END_MARKER).lstrip()
        for text in texts
    ]
    return pc.ascii_split_whitespace(pa.array(normalised, pa.large_string()))


def _build_automaton(texts: list[str], window_words: int) -> Automaton:
    """Build an automaton over all windows, labelling each with the index of its source text."""
    words = _words(texts)
    offsets = words.offsets.to_numpy()
    word_counts = np.diff(offsets) - 1
    window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + concat_ranges(window_counts)
    lengths = np.minimum(word_counts, window_words)[text_indices]
    return Automaton.of(words.flatten(), starts, lengths, text_indices)


def _scan_batches(
    arrays: Broadcast, item_ids: list[str | None], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    automaton = Automaton(**arrays.value)

    def compute_overlaps(rows: list[tuple]) -> Iterator[tuple]:
        words = _words([text for text, _ in rows])
        match_ranges, states = automaton.occurrences(words.flatten())
        offsets = words.offsets.to_pylist()
        bounds = np.searchsorted(match_ranges[:, 0], offsets).tolist()
        for row, (start, end), row_matches in zip(
            rows, pairwise(offsets), map(slice, bounds, bounds[1:])
        ):
            hits = (match_ranges[row_matches] - start).tolist()
            items = (
                {item_ids[i] for i in automaton.labels_of(states[row_matches])}
                if hits
                else set()
            )
            yield end - start - 1, *_merge_overlap(*row, hits, items - {None})

    for batch in batches:
        rows = zip(values(batch.field("text")), values(batch.field("overlap")))
        for chunk in chunk_by_size(rows, TEXT_CHARS_AT_ONCE, lambda row: len(row[0])):
            yield pa.array(list(compute_overlaps(chunk)), OVERLAP_TYPE)


def _merge_overlap(
    text: str, previous: dict | None, hits: list[list[int]], items: set[str]
) -> tuple:
    """Merge a text's hits with those from previous passes and return `n_hit, items, spans`."""
    if previous:
        hits = hits + [
            [span["start_word"], span["end_word"]] for span in previous["spans"]
        ]
        items = items.union(previous["items"])
    merged_ranges = []
    for start, end in sorted(hits):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    hit_word_count = sum(end - start for start, end in merged_ranges)
    return (
        hit_word_count,
        sorted(items),
        list(_map_to_original_spans(text, merged_ranges)),
    )


def _map_to_original_spans(
    text: str, word_ranges: list[list[int]]
) -> Iterator[tuple[int, int, int, int]]:
    words, consumed = WORD_PATTERN.finditer(text), 0
    for start, end in word_ranges:
        first_word = last_word = next(islice(words, start - consumed, None))
        if end - start > 1:
            last_word = next(islice(words, end - start - 2, None))
        consumed = end
        yield first_word.start(), last_word.end(), start, end
