"""Test that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import hashlib
import random
import struct
from itertools import product

import pytest
import regex
import tiktoken

from scorebook.llm import bpe, jobs
from tests.llm.support import make_documents_df, random_text
from tests.support.tables import assert_same_rows, read_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_multilingual_vocabulary()


def make_reference_encoder(vocabulary):
    settings = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", **settings, special_tokens={}).encode_ordinary


def test_round_trips_edge_cases_and_long_words(
    spark, small_batches, vocabulary, odd_rows
):
    texts = [
        "it's  they'LL\n\n 12345 <|endoftext|>  ",
        "\x1c\x1d a\x85\xa0  b \u3000\ufeff e\u0301",
        " " + "a" * 20_001,
        " " * 3_000 + "x" + "-" * 4_001 + "ab" * 900,
        "日本語" * 700,
        random_text(1, 2_000).replace(" ", ""),
    ]
    rows = [*odd_rows, *enumerate(texts, 20)]
    encode = make_reference_encoder(vocabulary)
    actual = bpe.encode_and_decode(
        make_documents_df(spark, rows, "token_ids", "word"), vocabulary
    )
    expected = [
        (n, text, "extra", encode(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert_same_rows(
        actual.select("doc_id", "text", "word", "token_ids", "decoded"), expected
    )


def test_unicode_letter_and_number_classes_match_tiktoken(spark, vocabulary):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern in (r"\p{L}", r"\p{N}"):
        expected = bytes(
            make_reference_encoder(bpe.Vocabulary(BYTE_RANKS, pattern))(all_chars)
        ).decode()
        assert (
            "".join(
                regex.findall(
                    pattern,
                    bpe.RECENT_UNICODE_PATTERN.sub(bpe.UNASSIGNED_CHAR, all_chars),
                )
            )
            == expected
        )

    rows = [(1, "a\U00010940's"), (2, "1\U00011de02 é\u088f's")]
    encode = make_reference_encoder(vocabulary)
    actual = bpe.encode(make_documents_df(spark, rows), vocabulary)
    assert_same_rows(actual, [(n, text, encode(text)) for n, text in rows])


@pytest.mark.parametrize("seed", range(3))
def test_handles_shuffled_ranks_and_unreachable_tokens(spark, seed):
    rng = random.Random(seed)
    candidates = [
        bytes(seq) for size in (2, 3, 4, 5) for seq in product(b"abc", repeat=size)
    ]
    tokens = [token for token in candidates if rng.random() < 0.7]
    vocabulary = bpe.Vocabulary(
        BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 999), 400)))
    )
    sizes = [*range(1, 12)] * 9 + [129, 300, 700] * 4
    rows = list(enumerate("".join(rng.choices("aaabc", k=size)) for size in sizes))
    encode = make_reference_encoder(vocabulary)
    actual = bpe.encode(make_documents_df(spark, rows), vocabulary)
    assert_same_rows(actual, [(n, text, encode(text)) for n, text in rows])


@pytest.mark.parametrize("remembered_bytes", [0, 5_000, 1 << 20])
def test_memory_limits_do_not_affect_tokens(
    spark, monkeypatch, vocabulary, remembered_bytes
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(bpe, "TEXT_CHARS_AT_ONCE", 500)
    monkeypatch.setattr(bpe, "WORDS_AT_ONCE", 30)
    rows = [(n, random_text(n % 7, 3 * n)) for n in range(40)]
    encode = make_reference_encoder(vocabulary)
    actual = bpe.encode(make_documents_df(spark, rows).repartition(1), vocabulary)
    assert_same_rows(actual, [(n, text, encode(text)) for n, text in rows])


def test_split_pattern_with_capture_groups(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS | {b"ab": 256, b" a": 257}, r"( ?)(\S+)|\s")
    actual = bpe.encode(make_documents_df(spark, [(1, "ab  ac")]), vocabulary)
    assert_same_rows(actual, [(1, "ab  ac", [256, 32, 257, 99])])


def test_decode_handles_null_and_unknown_ids(spark):
    rows = [
        ([104, 105], b"hi"),
        ([], b""),
        (None, b""),
        ([195], b"\xc3"),
        ([104, 999], None),
    ]
    rows += [
        ([None], None),
        ([120] * (bpe.ROWS_PER_QUERY + 1), b"x" * (bpe.ROWS_PER_QUERY + 1)),
    ]
    token_ids_df = spark.createDataFrame(
        [row[:1] for row in rows], "token_ids ARRAY<BIGINT>"
    )
    assert_same_rows(bpe.decode(token_ids_df, bpe.Vocabulary(BYTE_RANKS)), rows)


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


def test_empty_input(no_documents, vocabulary):
    assert not bpe.encode_and_decode(no_documents, vocabulary).collect()


def test_token_round_trip_job_matches_reference(spark, small_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    expected = []
    for row in read_table(small_dir, "documents"):
        ids, text = encode(row["text"] or ""), (row["text"] or "").encode()
        digests = (
            hashlib.sha256(data) for data in (struct.pack(f"<{len(ids)}I", *ids), text)
        )
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert_same_rows(jobs.token_round_trip(spark, small_dir), expected)
