"""Language identification with a byte-level convolutional network.

In addition to the labelled languages, the network learns a background class (see `background`).
Text in an unknown language, or with no linguistic content, therefore gets a low score for whichever
language is predicted.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import let
from scorebook.llm import convnet
from scorebook.llm.background import make_background_sample
from scorebook.llm.batches import chunk_by_size, values
from scorebook.llm.convnet import PADDING_BYTE, WINDOW_BYTES, ByteConvNet
from scorebook.llm.corpus import annotate, map_arrow_batches, sanitized_text
from scorebook.operators.ordering import top_n_per_group
from scorebook.operators.scratch import materialize
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SAMPLE_ROWS = 8_000
BATCH_BYTES = 8_192 * WINDOW_BYTES
# Low enough to keep bilingual text, where the top language scores about 0.5.
MIN_SCORE = 0.4

# Lookup table of the byte values that can be part of a letter.
IS_LETTER_BYTE = np.array(
    [byte >= 0x80 or chr(byte).isalpha() for byte in range(255)] + [False]
)

PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over the background class, then `languages`. Empty if trained without labels."""

    languages: list[str]
    network: ByteConvNet | None


def train_language_model(
    labelled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    steps: int = convnet.TRAINING_STEPS,
    filters_per_width: int = convnet.FILTERS_PER_WIDTH,
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    The network is fitted to a stratified sample of at most `sample_rows` distinct texts, with an
    equal share for each language, however rare or duplicated its texts are. A text's hash
    determines whether it is sampled and the offsets of its training windows, which can fall
    anywhere in the text, so the model is independent of row order and ids. The defaults suit about
    a dozen languages; increase the steps and filters for more.
    """
    training_df = labelled_df.select("lang", "text").dropna(subset="lang")
    sample = sorted(
        _sample_training_windows(
            training_df, sample_rows, steps * convnet.BATCH_WINDOWS
        )
    )
    languages = sorted({language for language, _ in sample})
    if not languages:
        return LanguageModel([], None)

    # Truncate about half of the windows so that the network also learns to classify short texts.
    rng = random.Random(0)
    language_samples = [
        window[: rng.randrange(4, 2 * WINDOW_BYTES)] for _, window in sample
    ]
    background_samples = [
        make_background_sample(window, rng) for window in language_samples[::2]
    ]
    labels = [1 + languages.index(language) for language, _ in sample] + [0] * len(
        background_samples
    )
    windows = convnet.to_padded_windows(language_samples + background_samples)
    network = convnet.train(windows, np.array(labels), steps, filters_per_width)
    return LanguageModel(languages, network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, predicted from the full `text` column only.

    Text of any length is split into fixed-length windows. A language's score is its mean
    probability over the windows, weighted by letter count; ties are broken by language name. Text
    that is null or has no letters gets `und` with score 0, as does all text if the model is empty.
    Rows are scored independently, including duplicates, and empty input gives empty output. Other
    columns pass through, unless their names collide with the output columns.
    """
    return annotate(documents, partial(_predict_batches, model), PREDICTION_TYPE)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose `identify_language` score is at least `min_score`, which must be positive.

    Rows are unchanged, except that nulls in an existing `lang` column are filled with the predicted
    language. An empty model cannot score text, so in that case every row with a letter is kept.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(LETTER_PATTERN))
    prediction = map_arrow_batches(
        sanitized_text(), partial(_predict_batches, model), PREDICTION_TYPE
    )
    scored_df = documents.select(F.struct("*").alias("row"), prediction.alias("found"))
    row = F.col("row")
    if "lang" in documents.columns:
        row = row.withField("lang", F.coalesce("row.lang", "found.lang_pred"))
    return (
        scored_df.where(F.col("found.score") >= min_score)
        .select(row.alias("row"))
        .select("row.*")
    )


def _sample_training_windows(
    labelled_df: DataFrame, sample_rows: int, num_windows: int
) -> list[tuple[str, bytes]]:
    """Sample about `num_windows` windows, balanced by language, at pseudo-random text offsets."""
    hashed_df = labelled_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    hashes_df = materialize(
        hashed_df.where(F.col("text").rlike(LETTER_PATTERN)).drop("text").distinct()
    )
    language_stats = (
        hashes_df.groupBy("lang").agg(F.count("*"), F.min("draw")).take(sample_rows + 1)
    )
    if len(language_stats) > sample_rows:
        raise ValueError(
            f"a sample of {sample_rows} rows cannot hold all the languages"
        )
    if not language_stats:
        return []

    def lookup_by_language(value_fn) -> Column:
        entries = (
            F.lit(x)
            for lang, *stats in language_stats
            for x in (lang, value_fn(*stats))
        )
        return F.create_map(*entries)[F.col("lang")]

    # Rank only the lowest hashes: a few times the quota, always including each language's minimum.
    quota = sample_rows // len(language_stats)
    windows_per_language = num_windows / len(language_stats)
    max_hash = lookup_by_language(
        lambda num_texts, min_hash: min(
            min_hash + 2**65 * quota // num_texts, 2**63 - 1
        )
    )
    keys_df = top_n_per_group(
        hashes_df.where(F.col("draw") <= max_hash), ["lang"], ["draw"], quota
    )
    sampled_df = hashed_df.join(F.broadcast(keys_df), keys_df.columns).dropDuplicates(
        keys_df.columns
    )

    def extract_windows(text: Column) -> Column:
        num_offsets = F.greatest(F.length(text) - WINDOW_BYTES, F.lit(0)) + 1
        windows_per_text = lookup_by_language(
            lambda num_texts, _: math.ceil(windows_per_language / min(num_texts, quota))
        )
        offset_hashes = F.transform(
            F.sequence(F.lit(1), windows_per_text), lambda i: F.hash("draw", i)
        )
        return F.transform(
            offset_hashes,
            lambda h: F.substring(text, F.pmod(h, num_offsets) + 1, WINDOW_BYTES),
        )

    rows = sampled_df.select(
        "lang", let(F.col("text").cast("binary"), extract_windows)
    ).collect()
    return [(lang, bytes(window)) for lang, windows in rows for window in windows]


def _predict_batches(
    model: LanguageModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    class_names = np.array([UNDETERMINED, *model.languages], object)
    for texts in batches:
        votes = np.zeros((len(texts), len(class_names)))
        for row_indices, windows in (
            _iter_window_batches(texts) if model.languages else ()
        ):
            letter_counts = IS_LETTER_BYTE[windows].sum(1, keepdims=True)
            np.add.at(
                votes, row_indices, letter_counts * model.network.probabilities(windows)
            )
        # The background class lowers the scores, but only a text with no votes is undetermined.
        totals = votes.sum(1)
        votes[:, 0] = np.where(totals > 0, -1, 0)
        scores = votes.max(1) / np.where(totals > 0, totals, 1)
        predictions = pa.array(class_names[votes.argmax(1)], pa.string())
        yield pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], PREDICTION_TYPE.names
        )


def _iter_window_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of `(row_indices, windows)` for texts that contain a letter."""
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_pylist()
    segments = (
        (row, text[start : start + BATCH_BYTES])
        for row, text in enumerate(values(texts.cast(pa.large_binary())))
        if has_letter[row]
        for start in range(0, len(text), BATCH_BYTES)
    )
    for batch in chunk_by_size(
        segments, BATCH_BYTES, lambda segment: len(segment[1]) + WINDOW_BYTES
    ):
        padded = [
            text + bytes([PADDING_BYTE]) * (-len(text) % WINDOW_BYTES)
            for _, text in batch
        ]
        row_indices = np.repeat(
            [row for row, _ in batch], [len(text) // WINDOW_BYTES for text in padded]
        )
        yield row_indices, np.frombuffer(b"".join(padded), np.uint8).reshape(
            -1, WINDOW_BYTES
        )
