"""Detection and masking of personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.corpus import annotate, map_arrow_batches, sanitized_text
from scorebook.llm.secret_patterns import without_secrets
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Words that suggest a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {"dummy", "example", "invoice", "isbn", "order", "serial", "version"}
)

# Countries whose IBANs end with a full group of four, keyed by length (ISO 13616). The length is
# the only way to avoid matching the next word, such as "BIC" or "EUR", as part of the number.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}

SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


def passes_luhn(candidate: str) -> bool:
    """Return whether the candidate has 13 to 19 digits and a valid Luhn check digit."""
    digits = _extract_digits(candidate)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(candidate: str) -> bool:
    """Return whether an IBAN has a plausible length and valid ISO 7064 check digits."""
    iban = candidate.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _build_iban_pattern() -> str:
    fixed_length_patterns = [
        f"(?<=(?:{countries})..)(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_IBANS.items()
    ]
    fallback_pattern = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{'|'.join([*fixed_length_patterns, fallback_pattern])})\b"


def _extract_digits(candidate: str) -> str:
    return "".join(filter(str.isdigit, candidate))


def _has_valid_octets(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _has_phone_length(candidate: str) -> bool:
    return 9 <= len(_extract_digits(candidate)) <= 15


def _is_issuable_ssn(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII. `score` is the base score before context adjustment."""

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str


# The context penalty never takes these below `MIN_SCORE`. The lookbehinds do not change what
# matches: they keep a failed match from being retried at every position of a long run.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact email mail mailto write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.7,
        "address client host ip",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        passes_luhn,
        0.8,
        "card credit debit mastercard visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_length,
        0.7,
        "call fax mobile phone tel",
    ),
)
# Matches of these are skipped if fully covered by spans from earlier recognizers. A `pan` is a card
# number adjacent to other numbers, and a `localphone` is a phone number without a country code.
ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        "iban", _build_iban_pattern(), passes_mod_97, 0.8, "account bank iban transfer"
    ),
    Recognizer(
        "pan",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        passes_luhn,
        0.6,
        "card cards credit debit mastercard visa",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issuable_ssn,
        0.3,
        "security social ssn",
    ),
    Recognizer(
        "localphone",
        r"(?<![\w+(.-])\(?[0-9]{3,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        _has_phone_length,
        0.3,
        "call fax mobile phone tel",
    ),
)


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `spans` column with the `kind, start, end, score` of all PII in the full `text`.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are ordered by
    kind, as in `HIGH_CONFIDENCE_RECOGNIZERS` and `ADDITIONAL_RECOGNIZERS`, then by start. Spans of
    the same kind are the leftmost non-overlapping matches; a match that fails validation is dropped
    without retrying a shorter one.

    Rows are processed independently, including duplicates, and null or empty text has no spans.
    Other columns pass through, including nulls, except that an existing `spans` column is replaced.
    Empty input gives empty output.
    """
    return annotate(
        documents,
        partial(_detect_batches, min_score),
        pa.struct({"spans": pa.list_(SPAN_TYPE)}),
    )


def mask_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE, secrets_too: bool = False
) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`.

    Overlapping spans are merged and take the tag of the first. Text without spans, including null,
    is unchanged. With `secrets_too`, secrets are masked first in the same pass, as in
    `mask_secrets`, so that digits within a credential are not mistaken for a card number.
    """
    masked = map_arrow_batches(
        sanitized_text(), partial(_mask_batches, min_score, secrets_too), pa.string()
    )
    return documents.withColumn("text", F.coalesce(masked, "text"))


def _detect_batches(
    min_score: float, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in batches:
        spans = [
            _find_spans(text, min_score) if text else []
            for text in _prefilter_texts(texts)
        ]
        yield pa.StructArray.from_arrays(
            [pa.array(spans, pa.list_(SPAN_TYPE))], ["spans"]
        )


def _mask_batches(
    min_score: float, secrets_too: bool, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in batches:
        secrets_masked = (
            without_secrets(texts) if secrets_too else pa.nulls(len(texts), pa.string())
        )
        candidate_texts = _prefilter_texts(
            pc.coalesce(secrets_masked.cast(texts.type), texts)
        )
        pii_masked = [
            text and _mask_spans(text, _find_spans(text, min_score))
            for text in candidate_texts
        ]
        yield pc.coalesce(pa.array(pii_masked, pa.string()), secrets_masked)


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if it has no digit or at sign, since every pattern requires one."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return (
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    )


def _find_spans(text: str, min_score: float) -> list[tuple[str, int, int, float]]:
    spans, covered = [], bytearray(len(text))
    for recognizer in (*HIGH_CONFIDENCE_RECOGNIZERS, *ADDITIONAL_RECOGNIZERS):
        for match in regex.finditer(recognizer.pattern, text):
            start, end = match.span()
            if not recognizer.confirms(match[0]):
                continue
            if recognizer in ADDITIONAL_RECOGNIZERS and all(covered[start:end]):
                continue
            if (score := _score_span(recognizer, text, start, end)) >= min_score:
                spans.append((recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(regex.findall(r"\p{L}+", context.lower()))
    score = recognizer.score + CONTEXT_BOOST * bool(
        words & set(recognizer.supporting_words.split())
    )
    return round(
        min(score - CONTEXT_PENALTY * bool(words & NEGATIVE_CONTEXT_WORDS), 1.0), 2
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, float]]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if spans else None
