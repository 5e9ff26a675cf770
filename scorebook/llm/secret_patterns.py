"""Credential patterns and helpers for finding candidate secrets in text."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BITS_PER_CHARACTER = 2.5
# Placeholders that documentation commonly uses instead of a real value.
PLACEHOLDER_PATTERN = re.compile(
    "(?i)changeme|dummy|example|password|placeholder|sample|xxxx|your|123456"
)


@dataclass(frozen=True)
class Detector:
    """A pattern for one kind of credential. The value is its capture group, or else the whole match.

    The pattern must behave the same in Python's `re` and in RE2, which prefilters batches of texts.
    """

    kind: str
    pattern: str
    min_value_chars: int = 0


@dataclass(frozen=True)
class Candidate:
    """A match from `start` to `end`, in code points, whose `value` begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int
    value: str


ASSIGNMENT_DETECTOR = Detector(
    "assign",
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    min_value_chars=6,
)
ACCESS_KEY_DETECTOR = Detector("access", "AKIA[A-Z0-9]{16,}")
HEX_DETECTOR = Detector("hex", "[0-9a-f]{24,}")

GENERIC_DETECTORS = (ASSIGNMENT_DETECTOR, ACCESS_KEY_DETECTOR, HEX_DETECTOR)
# Documented provider token prefixes and protocol-specific credential formats.
SPECIFIC_DETECTORS = (
    Detector("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"),
    Detector("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Detector("google", r"AIza[\w-]{35,}"),
    Detector("bearer", r"Bearer +([\w.~+/=-]+)", min_value_chars=20),
    Detector("url", r"://[^\s:/@]+:([^\s:/@]+)@", min_value_chars=6),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=][\sA-Za-z0-9+/=]*)",
        40,
    ),
)
DETECTORS = (*GENERIC_DETECTORS, *SPECIFIC_DETECTORS)
# Bare hex strings are not masked: they are far more often checksums or revision ids than secrets.
MASKING_DETECTORS = tuple(
    detector for detector in DETECTORS if detector != HEX_DETECTOR
)


def scan_texts(
    texts: pa.Array, detectors: Sequence[Detector]
) -> Iterator[tuple[str, list[Candidate]]]:
    """Yield each text with its candidates, ordered by start and then by detector.

    A text with no candidates may be yielded as ''. Each detector finds its leftmost non-overlapping
    matches. A match whose value is too short is dropped, and its span is not searched again.
    """
    combined_pattern = "|".join(f"(?:{detector.pattern})" for detector in detectors)
    for index, has_match in enumerate(
        pc.match_substring_regex(texts, combined_pattern).to_pylist()
    ):
        text = texts[index].as_py() if has_match else ""
        candidates = (
            match
            for detector in detectors
            if text
            for match in _find_matches(detector, text)
        )
        yield text, sorted(candidates, key=lambda candidate: candidate.start)


def without_secrets(texts: pa.Array) -> pa.Array:
    """Replace values found by `MASKING_DETECTORS` with `<SECRET>`. Texts with none become null."""
    return pa.array(
        [_mask_text(*result) for result in scan_texts(texts, MASKING_DETECTORS)],
        pa.string(),
    )


def looks_live(value: str) -> bool:
    """Return whether a value could be real: not a placeholder, plain word or low-entropy string."""
    is_word = value.isalpha() and (value.islower() or value.istitle())
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return (
        entropy >= MIN_BITS_PER_CHARACTER
        and not is_word
        and not PLACEHOLDER_PATTERN.search(value)
    )


def _find_matches(detector: Detector, text: str) -> Iterator[Candidate]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value_group = match.lastindex or 0
        if len(match[value_group]) >= detector.min_value_chars:
            yield Candidate(
                detector.kind,
                *match.span(),
                match.start(value_group),
                match[value_group],
            )


def _mask_text(text: str, candidates: list[Candidate]) -> str | None:
    parts, cursor = [], 0
    for start, length in sorted(
        (candidate.value_start, len(candidate.value)) for candidate in candidates
    ):
        if start >= cursor:
            parts += text[cursor:start], "<SECRET>"
        cursor = max(cursor, start + length)
    return "".join(parts) + text[cursor:] if candidates else None
