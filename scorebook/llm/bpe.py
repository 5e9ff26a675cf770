"""Byte-level BPE encoding and decoding, run as queries on an embedded DuckDB in each partition.

Spark partitions the texts. Each task splits them into words and encodes the uncached words in bulk:
one row per token position is joined to the merge table, and a recursive query merges each word's
leftmost lowest-ranked pair until no merge applies. Decoding is an ordered aggregation.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import coalesce_empty_array
from scorebook.llm.batches import chunk_by_size, concat_ranges, values
from scorebook.llm.corpus import annotate, map_arrow_batches, sanitized_text
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. The `regex` module recognizes them
# but tiktoken does not, so text is split as if they were still unassigned.
RECENT_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
RECENT_UNICODE_PATTERN = re.compile(
    re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        f"[{RECENT_UNICODE_RANGES}]",
    )
)
UNASSIGNED_CHAR = "\uffff"

MAX_VOCABULARY_BYTES = 64 << 20
TEXT_CHARS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 200_000
ROWS_PER_QUERY = 250_000
REMEMBERED_BYTES = 16 << 20
# The recursive query runs one iteration per merge, so longer words are split into overlapping chunks.
WORD_CHUNK_BYTES = 128

NO_TOKEN = -1
TOKEN_LIST_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct(
    {"token_ids": TOKEN_LIST_TYPE, "packed_ids": pa.binary(), "decoded": pa.binary()}
)

# Each row holds a token and the next token (`follower`). A merge drops the pair's left row, and
# writes the merged token to the right row's `token` and the preceding row's `follower`.
MERGE_TOKENS_SQL = """
WITH RECURSIVE state(word, pos, token, follower, settled) AS (
    SELECT word, pos, token, follower, false FROM symbols
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(merged::BIGINT * 4294967296 + pos) AS rank_and_pos
            FROM state JOIN merges ON head = token AND tail = follower
            WHERE NOT settled
            GROUP BY word
        ),
        chosen AS (
            SELECT word, (rank_and_pos >> 32)::INT AS merged,
                   (rank_and_pos & 4294967295)::INT AS place
            FROM lowest
        )
        SELECT word,
               CASE WHEN pos > place THEN pos - 1 ELSE pos END,
               CASE WHEN pos = place + 1 THEN merged ELSE token END,
               CASE WHEN pos = place - 1 THEN merged ELSE follower END,
               place IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT settled AND pos IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE settled ORDER BY word, pos
"""

DECODE_TOKENS_SQL = """
SELECT unhex(string_agg(v.spelling, '' ORDER BY t.pos)) AS bytes, count(v.spelling) AS known
FROM tokens AS t LEFT JOIN vocabulary AS v USING (token)
GROUP BY t.piece
ORDER BY t.piece
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to ranks, which are also their ids, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load one base64 token and rank per line. Size is capped since every task gets a copy."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_table(self) -> pa.Table:
        """Return every token pair that concatenates to a third token, whose rank is the merge's."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return pa.table(list(columns), ["head", "tail", "merged"])


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, the BPE encoding of the full `text`, without special tokens.

    Each match of the split pattern is encoded separately; a match that is already in the vocabulary
    becomes a single token. Rows are not deduplicated. A null or empty text has no tokens, and the
    ids of a long text must fit within Spark's 2 GB row limit. Other columns pass through, except
    that an existing `token_ids` is replaced. Empty input produces empty output.
    """
    mapper = partial(_encode_batches, vocabulary, vocabulary.merge_table())
    return documents.withColumn(
        "token_ids", map_arrow_batches(sanitized_text(), mapper, TOKEN_LIST_TYPE)
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the bytes decoded from `token_ids`.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    token_ids = F.transform(
        coalesce_empty_array("token_ids"),
        lambda token_id: F.coalesce(token_id, F.lit(NO_TOKEN)),
    )
    return rows.withColumn(
        "decoded",
        map_arrow_batches(token_ids, partial(_decode_batches, vocabulary), pa.binary()),
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run `encode` and `decode` in one pass. Also add the ids as little-endian `packed_ids`."""
    mapper = partial(_round_trip_batches, vocabulary, vocabulary.merge_table())
    return annotate(documents, mapper, ROUND_TRIP_TYPE)


def _encode_batches(
    vocabulary: Vocabulary, merges: pa.Table, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    with closing(_connect()) as database:
        yield from _Encoder(database, vocabulary, merges).encode_batches(batches)


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    with closing(_connect()) as database:
        yield from map(_Decoder(database, vocabulary).decode, batches)


def _round_trip_batches(
    vocabulary: Vocabulary, merges: pa.Table, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    with closing(_connect()) as database:
        decoder = _Decoder(database, vocabulary)
        for token_lists in _Encoder(database, vocabulary, merges).encode_batches(
            batches
        ):
            packed_ids = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in token_lists]
            )
            columns = token_lists, packed_ids, decoder.decode(token_lists)
            yield pa.StructArray.from_arrays(columns, ROUND_TRIP_TYPE.names)


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory database limited to the task's one core, with join reordering disabled."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
    database.execute("SET enable_progress_bar = false")
    # By default, DuckDB's allocator retains up to hundreds of megabytes of freed memory.
    database.execute("SET allocator_flush_threshold = '1MB'")
    database.execute("SET allocator_bulk_deallocation_flush_threshold = '1MB'")
    return database


def _has_recent_characters(text: str) -> bool:
    """Check for post-Unicode 16 characters. Most text is Latin-1 and skips the slower search."""
    return len(text.encode("latin-1", "ignore")) < len(text) and bool(
        RECENT_UNICODE_PATTERN.search(text)
    )


def _to_list_array(lengths: np.ndarray, tokens: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), tokens)


class _Encoder:
    """Encodes texts using a size-bounded cache of word encodings."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary, merges
    ):
        self._database = database
        self._ranks = vocabulary.ranks
        self._lengths = {rank: len(token) for token, rank in self._ranks.items()}
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(vocabulary.pattern)
        self._forget()
        database.from_arrow(merges).create("merges")

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for batch in batches:
            for texts in chunk_by_size(values(batch), TEXT_CHARS_AT_ONCE):
                token_lists = self._encode_texts(texts)
                # Arrow and DuckDB have separate heaps, so neither can reuse what the other freed.
                pa.default_memory_pool().release_unused()
                yield token_lists

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        word_arrays = [pa.array([], pa.binary())]
        word_offsets = [0]
        for text in texts:
            text_word_arrays = [
                pa.array(words, pa.binary()) for words in self._split(text)
            ]
            word_arrays += text_word_arrays
            word_offsets.append(word_offsets[-1] + sum(map(len, text_word_arrays)))
        words = pa.concat_arrays(word_arrays).dictionary_encode()
        word_tokens = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_offsets), word_tokens.values
        )

    def _split(self, text: str) -> Iterable[list[str]]:
        """Split text into bounded lists of words. Short texts use a single, faster `findall`."""
        if _has_recent_characters(text):
            matches = self._pattern.finditer(
                RECENT_UNICODE_PATTERN.sub(UNASSIGNED_CHAR, text), concurrent=False
            )
            words = (text[match.start() : match.end()] for match in matches)
        elif len(text) <= WORDS_AT_ONCE and not self._pattern.groups:
            return [self._pattern.findall(text, concurrent=False)]
        else:
            words = map(itemgetter(0), self._pattern.finditer(text, concurrent=False))
        return iter(lambda: list(islice(words, WORDS_AT_ONCE)), [])

    def _recall(self, words: pa.BinaryArray) -> pa.ListArray:
        """Look up the encodings of distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._encodings.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Probe the input words with the cached ones, since the input makes the smaller hash table.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        pa.default_memory_pool().release_unused()
        self._encodings = pa.concat_arrays(
            [self._encodings, self._encode_words(uncached_words.to_pylist())]
        )
        return self._encodings.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._encodings = pa.array([], TOKEN_LIST_TYPE)

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        precomputed = {
            i: [self._ranks[word]]
            for i, word in enumerate(words)
            if word in self._ranks
        }
        long_indices = [
            i
            for i, word in enumerate(words)
            if len(word) > WORD_CHUNK_BYTES and i not in precomputed
        ]
        chunks = list(
            {
                chunk
                for i in long_indices
                for _, chunk in _split_overlapping_chunks(words[i])
            }
        )
        chunk_encodings = dict(zip(chunks, self._contract(chunks).to_pylist()))
        precomputed |= {
            i: self._stitch(words[i], chunk_encodings) for i in long_indices
        }

        remaining_indices = [i for i in range(len(words)) if i not in precomputed]
        encodings = self._contract([words[i] for i in remaining_indices]), pa.array(
            precomputed.values(), TOKEN_LIST_TYPE
        )
        return pa.concat_arrays(encodings).take(
            np.argsort([*remaining_indices, *precomputed], kind="stable")
        )

    def _contract(self, words: list[bytes]) -> pa.ListArray:
        encodings = [pa.array([], TOKEN_LIST_TYPE)]
        for batch in chunk_by_size(words, ROWS_PER_QUERY):
            lengths = np.array([len(word) for word in batch])
            tokens = self._byte_tokens[np.frombuffer(b"".join(batch), np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[np.cumsum(lengths) - 1] = NO_TOKEN
            symbols = {
                "word": np.repeat(np.arange(len(batch), dtype=np.int32), lengths),
                "pos": concat_ranges(lengths).astype(np.int32),
                "token": tokens,
                "follower": next_tokens,
            }
            self._database.register("symbols", pa.table(symbols))
            merged = self._database.execute(MERGE_TOKENS_SQL).fetchnumpy()
            encodings.append(
                _to_list_array(np.bincount(merged["word"]), merged["token"])
            )
        return pa.concat_arrays(encodings)

    def _stitch(
        self, word: bytes, chunk_encodings: dict[bytes, list[int]]
    ) -> list[int]:
        """Splice the encodings of a long word's overlapping chunks at tokens they have in common.

        The result is exact: a token sequence is the BPE encoding of its bytes if every adjacent
        pair is, which holds within a chunk. If two chunks share no token at the same offset, as in
        a long run of one letter, the later chunk is re-encoded from progressively earlier token
        boundaries of the previous one.
        """
        tokens = []
        for start, chunk in _split_overlapping_chunks(word):
            end, lookback = start + len(chunk), 1
            while True:
                if chunk not in chunk_encodings:
                    (chunk_encodings[chunk],) = self._contract([chunk]).to_pylist()
                ids = chunk_encodings[chunk]
                chunk_tokens = list(
                    zip(accumulate(map(self._lengths.get, ids), initial=start), ids)
                )
                shared_tokens = set(tokens[-len(chunk) :]).intersection(chunk_tokens)
                if shared_tokens or start == 0:
                    break
                lookback *= 2
                start = tokens[max(len(tokens) - lookback, 0)][0]
                chunk = word[start:end]
            splice_point = min(shared_tokens, default=chunk_tokens[0])
            while tokens and tokens[-1][0] >= splice_point[0]:
                tokens.pop()
            tokens += chunk_tokens[chunk_tokens.index(splice_point) :]
        return [token for _, token in tokens]


def _split_overlapping_chunks(word: bytes) -> Iterator[tuple[int, bytes]]:
    overlap = WORD_CHUNK_BYTES // 4
    for start in range(0, len(word) - overlap, WORD_CHUNK_BYTES - overlap):
        yield start, word[start : start + WORD_CHUNK_BYTES]


class _Decoder:
    """Decodes lists of token ids to bytes, with a bounded number of tokens per query."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        hex_tokens = [token.hex() for token in vocabulary.ranks]
        token_ids = pa.array(vocabulary.ranks.values(), pa.int32())
        database.from_arrow(
            pa.table({"token": token_ids, "spelling": hex_tokens})
        ).create("vocabulary")

    def decode(self, token_lists: pa.ListArray) -> pa.Array:
        chunks = (
            (row_index, ids.values[start : start + ROWS_PER_QUERY])
            for row_index, ids in enumerate(token_lists)
            for start in range(0, len(ids), ROWS_PER_QUERY)
        )
        decoded_parts = [[] for _ in token_lists]
        for batch in chunk_by_size(chunks, ROWS_PER_QUERY, lambda chunk: len(chunk[1])):
            lengths = [len(ids) for _, ids in batch]
            tokens = {
                "piece": np.repeat(np.arange(len(batch), dtype=np.int32), lengths),
                "pos": np.arange(sum(lengths), dtype=np.int32),
                "token": pa.concat_arrays([ids for _, ids in batch]),
            }
            self._database.register("tokens", pa.table(tokens))
            results = self._database.execute(DECODE_TOKENS_SQL).fetchall()
            for (row_index, ids), (decoded_bytes, known_count) in zip(batch, results):
                decoded_parts[row_index].append(
                    decoded_bytes if known_count == len(ids) else None
                )
        return pa.array(
            [None if None in parts else b"".join(parts) for parts in decoded_parts],
            pa.binary(),
        )
