"""Detect credentials and distinguish leaks from examples by how widely they occur.

A pattern alone cannot distinguish a live key from one in a tutorial, but corpus statistics can: an
example is copied by many unrelated owners, while a real credential has one owner, however many
repositories contain it. Each candidate is hashed during the scan, and distinct repositories and
owners are counted per hash. Raw texts and secrets are never shuffled or written.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import ColumnOrName, as_column, sum_columns
from scorebook.llm.corpus import map_arrow_batches, sanitized_text
from scorebook.llm.secret_patterns import (
    DETECTORS,
    Candidate,
    scan_texts,
    looks_live,
    without_secrets,
)
from scorebook.operators.scratch import materialize
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import spread_join

register_pickle_by_value(__name__)

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "fingerprint": pa.string(),
        "looks_live": pa.bool_(),
    }
)
SECRET_FIELDS = [
    "kind",
    "start",
    "end",
    "fingerprint",
    "owners",
    "repositories",
    "verdict",
]


@dataclass(frozen=True)
class ExampleThresholds:
    """A value is an example if it reaches `owners`, or reaches `repositories` with multiple owners."""

    owners: int = 3
    repositories: int = 20

    def verdict(
        self, owner_count: Column, repository_count: Column, is_plausible: Column
    ) -> Column:
        is_example = (owner_count >= self.owners) | (
            (owner_count > 1) & (repository_count >= self.repositories)
        )
        return (
            F.when(is_example, EXAMPLE)
            .when(~is_plausible, PLACEHOLDER)
            .when(owner_count > 1, SHARED)
            .otherwise(LIVE)
        )


def scan_secrets(
    documents: DataFrame,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Return `doc_id, secrets` for every row, listing each candidate in `text` with its verdict.

    Each secret has its `kind`, the match's `start, end` in code points (end exclusive), the SHA-256
    `fingerprint` of its value, the value's `owners` and `repositories` counts across all documents,
    and the `verdict` from `classify_fingerprints`. Secrets are sorted by start, then in `DETECTORS`
    order.

    Null or empty texts have no secrets, and texts of any length are scanned in full. Duplicate rows
    each get a result but count as one repository. Null owners count as one owner, and null
    repositories as one repository per owner. Other columns are ignored; empty input gives no rows.
    """
    scanned = find_candidates(documents, owner, repository)
    occurrences = scanned.select(
        "row", "doc_id", F.posexplode("candidates").alias("place", "one")
    )
    occurrences = occurrences.select("row", "doc_id", "place", "one.*")
    classified = spread_join(
        occurrences,
        classify_fingerprints(scanned, thresholds),
        "fingerprint",
        spread_by="row",
    )

    sorted_secrets = F.sort_array(
        F.collect_list(F.struct("place", F.struct(*SECRET_FIELDS).alias("secret")))
    )
    flagged_docs = (
        classified.groupBy("row", "doc_id")
        .agg(sorted_secrets.secret.alias("secrets"))
        .drop("row")
    )
    clean_docs = scanned.where(F.size("candidates") == 0).select(
        "doc_id", F.array().alias("secrets")
    )
    return flagged_docs.union(clean_docs)


def find_candidates(
    documents: DataFrame,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
) -> DataFrame:
    """Materialize `doc_id, owner, repository, candidates` with a unique `row` id per input row."""
    scanned = documents.select(
        "doc_id",
        as_column(owner).alias("owner"),
        as_column(repository).alias("repository"),
        map_arrow_batches(
            sanitized_text(), _find_candidates_in_batches, pa.list_(CANDIDATE_TYPE)
        ).alias("candidates"),
    )
    return materialize(scanned.withColumn("row", F.monotonically_increasing_id()))


def classify_fingerprints(
    scanned: DataFrame, thresholds: ExampleThresholds = ExampleThresholds()
) -> DataFrame:
    """Return `fingerprint, owners, repositories, verdict` for each value from `find_candidates`.

    The verdict is the first that applies: `example` for a widely copied value, `placeholder` for one
    that does not look real, `shared` for one with multiple owners, and otherwise `live`.
    """
    value_keys = ["fingerprint", "looks_live"]
    occurrences = scanned.select("owner", "repository", F.inline("candidates"))
    # Each step aggregates map-side before its shuffle, so hot values and owners do not cause skew.
    by_owner = (
        occurrences.select(*value_keys, "owner", "repository")
        .distinct()
        .groupBy(*value_keys, "owner")
    )
    by_value = by_owner.agg(F.count("*").alias("repositories")).groupBy(value_keys)
    counts = by_value.agg(F.count("*").alias("owners"), *sum_columns("repositories"))
    verdict = thresholds.verdict(*map(F.col, ("owners", "repositories", "looks_live")))
    return counts.select(
        "fingerprint", "owners", "repositories", verdict.alias("verdict")
    )


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace each credential value in `text` with `<SECRET>`.

    Examples are masked too, since a widely copied leak looks like one. Bare hex strings are not
    masked. Overlapping values are merged into one tag, and texts with no credentials, including
    nulls, are unchanged. Each row is processed independently, and other columns pass through.
    """
    masked = map_arrow_batches(
        sanitized_text(), partial(map, without_secrets), pa.string()
    )
    return documents.withColumn("text", F.coalesce(masked, "text"))


def _find_candidates_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def to_record(candidate: Candidate) -> tuple:
        fingerprint = hashlib.sha256(candidate.value.encode()).hexdigest()
        return (
            candidate.kind,
            candidate.start,
            candidate.end,
            fingerprint,
            looks_live(candidate.value),
        )

    for texts in batches:
        records_per_text = [
            [*map(to_record, candidates)]
            for _, candidates in scan_texts(texts, DETECTORS)
        ]
        yield pa.array(records_per_text, pa.list_(CANDIDATE_TYPE))
