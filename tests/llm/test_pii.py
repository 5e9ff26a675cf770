"""Test PII detection and masking against reference regexes. All addresses and numbers are fictitious."""

import hashlib
import random
import re

from scorebook.llm import jobs
from scorebook.llm.pii import find_personal_data, mask_personal_data
from tests.llm.support import make_documents_df
from tests.support.tables import assert_same_rows, read_table, collect_dicts

CARD_NUMBER = "4111111111111111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_values = [
        (2 * d - 9 * (d > 4)) if n % 2 else d
        for n, d in enumerate(reversed(extract_digits(text)))
    ]
    return 13 <= len(luhn_values) <= 19 and sum(luhn_values) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_high_confidence_detectors_match_reference_regexes(
    spark, small_batches, odd_rows
):
    rng = random.Random(0)
    fragments = [*"..  --+@_(é🏏", "a", "b.c", "@d.e", "0", "007", "1.2", "255", "256"]
    fragments += [CARD_NUMBER, "+44 20 7946", " example "]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    rows = [*odd_rows, *enumerate(texts, 20)]
    results = collect_dicts(find_personal_data(make_documents_df(spark, rows, "spans")))
    assert len(results) == len(rows)
    for row in results:
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] in REFERENCE_DETECTORS
        ]
        assert spans == reference_spans(row["text"])
    assert {span["kind"] for row in results for span in row["spans"]} >= set(
        REFERENCE_DETECTORS
    )


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        f"1234567890123456 {CARD_NUMBER}": [("pan", 0.6)],
        f"order {CARD_NUMBER}": [("card", 0.6)],
        "card 4111111111111112": [],
        "SSN: 219-09-9999": [("ssn", 0.6)],
        "part 219-09-9999": [],
        "SSN: 666-09-9999": [],
        "call (202) 555-0143": [("localphone", 0.6)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    results = collect_dicts(
        find_personal_data(make_documents_df(spark, list(enumerate(expected))))
    )
    assert {
        r["text"]: [(s["kind"], s["score"]) for s in r["spans"]] for r in results
    } == expected


def test_iban_match_excludes_following_word(spark):
    masked_by_input = {
        "IBAN AT61 1904 3002 3457 3201 BIC X": "IBAN <IBAN> BIC X",
        "BE68539007547034 EUR 20": "<IBAN> EUR 20",
        "ES91 2100 0418 4502 0005 1332 2031": "<IBAN> 2031",
        "BE68 5390 0754 7034 PL61 1090 1014 0000 0712 1981 2874 ONLY": "<IBAN> <IBAN> ONLY",
        "DE89 3704 0044 0532 0130 00 EUR": "<IBAN> EUR",
        "BE69539007547034 EUR": "BE69539007547034 EUR",
    }
    result_df = mask_personal_data(
        make_documents_df(spark, list(enumerate(masked_by_input)))
    )
    assert_same_rows(result_df, list(enumerate(masked_by_input.values())))


def test_masking_merges_overlapping_spans_and_preserves_other_texts(spark, odd_rows):
    long_runs = "a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1 " + "1 " * 200_000
    masked_by_input = {
        f"é {CARD_NUMBER}@example.org, 192.0.2.1!": "é <EMAIL>, <IP>!",
        long_runs: long_runs,
    }
    result_df = mask_personal_data(
        make_documents_df(spark, [*odd_rows, *enumerate(masked_by_input, 20)], "spans")
    )
    expected = [*odd_rows, *enumerate(masked_by_input.values(), 20)]
    assert_same_rows(result_df, [(*row, "extra") for row in expected])


def test_empty_input(no_documents):
    assert not find_personal_data(mask_personal_data(no_documents)).collect()


def test_job_matches_reference(spark, small_dir):
    expected = []
    for row in read_table(small_dir, "documents"):
        spans = reference_spans(row["text"])
        digest = hashlib.sha256(",".join("%s:%d:%d" % span for span in spans).encode())
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected.append((row["doc_id"], *counts, digest.hexdigest()))
    assert_same_rows(jobs.personal_data(spark, small_dir).drop("spans"), expected)
