"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array does not fit in one task, and building it column by column would take one
pass per byte of the longest text. Instead, texts are split into short passages and grouped by
anchor, which co-locates all occurrences of a window (see `passages`). Then:

1. A passage with a unique anchor has no duplicate candidates and is left unchanged.
2. Tasks index the remaining passages, a batch of anchors at a time (see `bwt`, and `bwt_lanes` for
   anchors with few distinct passages). Adjacent suffixes whose common prefix spans a full window
   are occurrences of that window, and all but the earliest are duplicates.
3. A skewed anchor (one with too many passages) is salted across several tasks. The passages each
   task retains are split again with a longer anchor and go through the same steps.

Hashes only determine how passages are grouped. Every removed byte has been compared in an index.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.functions.values import let, or_blank, coalesce_empty_array
from scorebook.llm.batches import chunk_by_size, run_start_mask, values, rebatch_by_key
from scorebook.llm.bwt import CollectionIndex, build_index
from scorebook.llm.bwt_lanes import LaneIndex, build_lane_index, fits_lane
from scorebook.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key
from scorebook.llm.passages import MIN_SEED_BYTES, split_passages
from scorebook.llm.rivals import (
    PACKED_BIN_SCHEMA,
    PASSAGE_SCHEMA,
    PASSAGES_PER_BATCH,
    pack_passages,
    with_rivals,
)
from scorebook.operators.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    get_shared_folder,
)
from scorebook.operators.shards import join_colocated, materialize_sharded
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import lookup_join, get_shuffle_partitions
from scorebook.sources.filesystem import Location

register_pickle_by_value(__name__)

WINDOW_BYTES = 100
PASSAGES_PER_ANCHOR = 2_048
PASSAGES_PER_INDEX = 65_536
BYTES_PER_CHUNK = 1 << 16
TEXT_BYTES_PER_BIN = 1 << 21

LOCATION_FIELDS = {"doc_key": pa.int64(), "edition": pa.int32(), "start": pa.int32()}
# Null `bytes` marks a duplicate span. Other spans still need comparing with the rest of their anchor.
REPEAT_SCHEMA = pa.schema(
    {**LOCATION_FIELDS, "length": pa.int32(), "bytes": pa.binary()}
)
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_strings(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    passages_per_index: int = PASSAGES_PER_INDEX,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove all bytes covered by a `window`-byte substring that also occurs earlier.

    Earlier means in a document with a lower `doc_id`, or at a lower offset in the same document.
    Occurrences may overlap, never span documents, and are matched against the original input.
    Returns one row per document: `doc_id`, `n_bytes`, the maximal `removed` spans as `start, end`
    UTF-8 byte offsets, and the `kept` bytes, which may begin or end mid-character.

    Null text is treated as empty. Long texts are split in chunks, so their size is bounded only by
    Spark's 2 GB row limit. Rows with the same id and text count as one document, null ids sort
    last, and different texts sharing an id are separate documents in a deterministic order. Other
    columns are ignored, and empty input gives empty output. `passages_per_index` and
    `passages_per_anchor` limit the work per task and do not affect the result.
    """
    spark = documents.sparkSession
    folder = Location(spark, get_shared_folder(spark)).qualified()
    search = partial(_search_suffix_arrays, window, passages_per_index, folder)
    text_columns = F.lit(0).alias("start"), or_blank("text").cast("binary").alias(
        "bytes"
    )
    # An anchor slightly longer than half the window minimizes the number of passages.
    anchor_bytes = min(window // 2 + MIN_SEED_BYTES, window)
    repeats = []

    with freeing_shuffles(spark):
        rows, corpus_bytes = _materialize_pieces(
            documents.select(*document_key(), "doc_id", *text_columns)
        )
        first_pieces = materialize(
            rows.groupBy(DOCUMENT_KEY_COLUMNS).agg(F.min("piece").alias("piece"))
        )
        pieces = texts = join_colocated(
            rows, first_pieces.select("piece"), "piece", "left_semi"
        )
        while True:
            waves, has_skew = _passages(
                pieces, corpus_bytes, window, anchor_bytes, passages_per_anchor
            )
            wave_results = (
                wave.mapInArrow(search, from_arrow_schema(REPEAT_SCHEMA))
                for wave in waves
            )
            spans = reduce(DataFrame.union, map(materialize, wave_results))
            repeats.append(spans.where(F.isnull("bytes")))
            if not has_skew:
                break
            pieces, _ = _materialize_pieces(
                spans.where(F.isnotnull("bytes")).drop("length")
            )
            if anchor_bytes == window:
                # The anchor cannot grow, so raise the limit to group windows whose hashes collide.
                passages_per_anchor *= 2
            anchor_bytes = min(2 * anchor_bytes, window)

    repeat_spans = F.collect_list(F.struct("start", "length")).alias("repeats")
    by_document = (
        reduce(DataFrame.union, repeats).groupBy(DOCUMENT_KEY_COLUMNS).agg(repeat_spans)
    )
    by_piece = by_document.join(first_pieces, DOCUMENT_KEY_COLUMNS).drop(
        *DOCUMENT_KEY_COLUMNS
    )
    annotated = join_colocated(texts, by_piece, "piece", "left")
    annotated = annotated.select(
        F.col("doc_id").cast("bigint"), "bytes", coalesce_empty_array("repeats")
    )
    return annotated.toDF("doc_id", "bytes", "repeats").mapInArrow(
        _remove_repeats, from_arrow_schema(CLEANED_SCHEMA)
    )


def _materialize_pieces(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows with a new `piece` key, and return them with their total `bytes` size."""
    observation = Observation()
    pieces = materialize_sharded(
        rows.observe(observation, F.sum(F.length("bytes")).alias("sum")), "piece"
    )
    return pieces, observation.get["sum"] or 0


def _passages(
    pieces: DataFrame,
    corpus_bytes: int,
    window: int,
    anchor_bytes: int,
    per_anchor: int,
) -> tuple[list[DataFrame], bool]:
    """Return the passages that share an anchor, and whether any anchor is skewed.

    Passages are grouped by `meeting`, the salted anchor key. They overlap, so the passages of a
    highly repetitive text add up to several times its size. They are split into enough waves to
    keep each wave's shuffle smaller than the corpus. Later iterations use the same size budget,
    because each wave costs several stages however few passages it has.
    """
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    # The low bits of the anchor hash are the weakest; an odd modulus makes use of all the bits.
    bins = max(corpus_bytes // TEXT_BYTES_PER_BIN, 16 * num_partitions) | 1
    packed = pieces.select("piece", "bytes").mapInArrow(
        partial(_extract_packed_passages, window, anchor_bytes, bins),
        from_arrow_schema(PACKED_BIN_SCHEMA),
    )
    packed = packed.repartition("bin").sortWithinPartitions("bin")
    candidates, metrics = materialize_with_metrics(
        packed.mapInArrow(with_rivals, from_arrow_schema(PASSAGE_SCHEMA)),
        passages=F.sum("length"),
    )
    num_waves = (
        math.ceil(metrics["passages"] / corpus_bytes) if metrics["passages"] else 1
    )

    skewed_anchors = (
        candidates.groupBy("anchor").count().where(F.col("count") > per_anchor)
    )
    skewed_anchors, num_skewed = materialize_with_count(skewed_anchors)
    salt = F.pmod(F.xxhash64("piece", "offset"), F.ceil(F.col("count") / per_anchor))
    salted = lookup_join(
        candidates, skewed_anchors, "anchor", num_skewed, spread_by="piece"
    ).withColumns(
        {"meeting": F.xxhash64("anchor", salt), "is_crowded": F.isnotnull("count")}
    )
    waves = (
        salted.where(F.pmod("meeting", F.lit(num_waves)) == wave)
        for wave in range(num_waves)
    )
    return [_attach_passage_bytes(wave, pieces) for wave in waves], num_skewed > 0


def _attach_passage_bytes(passages: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return `LOCATION_FIELDS, meeting, is_crowded, bytes, fingerprint`, clustered by `meeting`."""
    passage_list = F.collect_list(
        F.struct("meeting", "is_crowded", "offset", "length")
    ).alias("wanted")
    joined = join_colocated(
        pieces, passages.groupBy("piece").agg(passage_list), "piece"
    )

    def extract_passage(text, passage):
        passage_bytes = F.substring(text, passage.offset + 1, passage.length).alias(
            "bytes"
        )
        start = (F.col("start") + passage.offset).alias("start")
        return F.struct(
            start,
            *(passage[n].alias(n) for n in ("meeting", "is_crowded")),
            passage_bytes,
        )

    extracted = let(
        "bytes",
        lambda text: F.transform(
            "wanted", lambda passage: extract_passage(text, passage)
        ),
    )
    exploded = joined.select(*DOCUMENT_KEY_COLUMNS, F.inline(extracted))
    exploded = exploded.repartition(
        get_shuffle_partitions(pieces.sparkSession), "meeting"
    )
    return exploded.sortWithinPartitions("meeting").withColumn(
        "fingerprint", F.xxhash64("bytes")
    )


def _extract_packed_passages(
    window: int, anchor_bytes: int, bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_chunks(chunk_group: list[tuple]) -> np.ndarray:
        pieces, offsets, texts = zip(*chunk_group)
        text_indices, starts, counts, anchors = split_passages(
            texts, window, anchor_bytes
        )
        starts += np.array(offsets)[text_indices]
        return np.column_stack(
            [np.array(pieces)[text_indices], starts, counts + window - 1, anchors]
        )

    chunks = (
        (piece, offset, text[offset : offset + BYTES_PER_CHUNK + window - 1])
        for batch in batches
        for piece, text in zip(batch["piece"].to_pylist(), values(batch["bytes"]))
        for offset in range(0, len(text) - window + 1, BYTES_PER_CHUNK)
    )
    passage_arrays = map(
        split_chunks,
        chunk_by_size(chunks, BYTES_PER_CHUNK, lambda chunk: len(chunk[2])),
    )
    for arrays in chunk_by_size(passage_arrays, PASSAGES_PER_BATCH):
        yield pack_passages(np.concatenate(arrays), bins)


def _search_suffix_arrays(
    window: int, passages_per_index: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    grouped_batches = rebatch_by_key(batches, ["meeting"], passages_per_index)
    for passages, index in _build_indexes(grouped_batches, window, folder):
        rows, offsets, lengths = _repeats(index, passages, window)
        repeats = {name: passages[name].to_numpy()[rows] for name in LOCATION_FIELDS}
        repeats |= {"start": repeats["start"] + offsets, "length": lengths}
        yield pa.RecordBatch.from_pydict(
            repeats | {"bytes": pa.nulls(len(rows))}, REPEAT_SCHEMA
        )

        pending = passages.take(index.firsts)
        pending = pending.filter(pending["is_crowded"])
        pending = pending.append_column("length", pc.binary_length(pending["bytes"]))
        yield pending.select(REPEAT_SCHEMA.names).cast(REPEAT_SCHEMA)


def _build_indexes(
    grouped_batches: Iterator[pa.RecordBatch], window: int, folder: str
) -> Iterator[tuple[pa.RecordBatch, CollectionIndex | LaneIndex]]:
    """Index each passage once: small groups get one lane each, and the rest share an index."""
    for passages in grouped_batches:
        # Identical passages take the least space in an index when they are adjacent.
        passages = _sort_passages(passages, "meeting", "fingerprint", *LOCATION_FIELDS)
        is_small = fits_lane(passages["bytes"], passages["meeting"].to_numpy())
        # Sharing an index also deduplicates across the salted groups of a skewed anchor.
        is_small &= ~passages["is_crowded"].to_numpy(zero_copy_only=False)
        if len(small := passages.filter(is_small)):
            yield small, build_lane_index(
                small["bytes"], small["meeting"].to_numpy(), folder, window
            )
        if len(
            large := _sort_passages(
                passages.filter(~is_small), "fingerprint", *LOCATION_FIELDS
            )
        ):
            yield large, build_index(large["bytes"], folder)


def _sort_passages(passages: pa.RecordBatch, *names: str) -> pa.RecordBatch:
    return passages.sort_by([(name, "ascending") for name in names])


def _repeats(
    index: CollectionIndex | LaneIndex, passages: pa.RecordBatch, window: int
) -> np.ndarray:
    """Return the rows, offsets and lengths of spans in which every window also occurs earlier."""
    location_order = np.lexsort(
        [passages[name].to_numpy() for name in reversed(LOCATION_FIELDS)]
    )
    rows, offsets, content_ids = index.windows(window)
    # Passages hold disjoint runs of fewer than `stride` windows, so positions follow corpus order.
    stride = window + 1
    positions = np.argsort(location_order)[rows] * stride + offsets

    earliest = np.full(content_ids.max() + 1, positions.max())
    np.minimum.at(earliest, content_ids, positions)
    repeat_positions = np.sort(positions[positions != earliest[content_ids]])
    run_starts = np.flatnonzero(
        run_start_mask(repeat_positions - np.arange(len(repeat_positions)))
    )
    ranks, span_offsets = np.divmod(repeat_positions[run_starts], stride)
    lengths = np.diff(run_starts, append=len(repeat_positions)) + window - 1

    # In a run of identical passages the first is the earliest, and the rest are full duplicates.
    duplicate_rows = np.delete(np.arange(len(passages)), index.firsts)
    full_lengths = index.lengths[np.searchsorted(index.firsts, duplicate_rows) - 1]
    return np.hstack(
        [
            [location_order[ranks], span_offsets, lengths],
            [duplicate_rows, 0 * full_lengths, full_lengths],
        ]
    )


def _remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, repeats in zip(values(batch["bytes"]), batch["repeats"]):
            spans = _merge_intervals(repeats.values) if len(repeats) else []
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            sizes.append(len(text))
            removed.append(spans)
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        yield pa.record_batch(
            [batch["doc_id"], sizes, removed, kept], schema=CLEANED_SCHEMA
        )


def _merge_intervals(repeats: pa.StructArray) -> list[tuple[int, int]]:
    starts = repeats.field("start").to_numpy()
    starts, ends = np.sort(starts), np.sort(starts + repeats.field("length").to_numpy())
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
