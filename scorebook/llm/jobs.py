"""Job entry points: each takes a session and a directory of tables and returns a per-row report.

Reports contain counts and digests instead of full texts, so two runs are cheap to compare.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.values import prevent_inlining
from scorebook.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    licences,
    pii,
    secret_patterns,
    secret_scan,
    substrings,
    warc,
)
from scorebook.llm.chat import ChatTemplate, format_chats
from scorebook.llm.corpus import read_table
from scorebook.llm.neighbours import find_nearest_neighbours
from scorebook.llm.prefix_trie import build_prefix_trie, compute_ending_digests
from scorebook.llm.quantiser import compress_vectors
from scorebook.operators.scratch import (
    materialize,
    materialize_with_count,
    new_folder_path,
)
from scorebook.operators.skew import lookup_join

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_SAMPLE_INTERVAL = 100


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, read them back, and return each page's record metadata.

    Quarantined gaps are appended to `out_dir/gaps`. There are none unless a file was corrupted.
    """
    archive_dir = out_dir or new_folder_path(spark, "warc")
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    entries_df = materialize(warc.read_archives(archives, keep_payloads=False))
    warc.get_quarantined_gaps(entries_df).write.mode("append").parquet(
        f"{archive_dir}/gaps"
    )
    pages_df = warc.resolve_pages(entries_df)
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 100-byte substrings that occurred earlier."""
    cleaned_df = substrings.remove_repeated_strings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licences that match each document as a whole, or its paragraphs or lines."""
    licences_df = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return licences_df.withColumn("notices", F.array_join("notices", ","))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors_df
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, and decode it again."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = bpe.encode_and_decode(
        documents, load_multilingual_vocabulary(tokenizer_dir)
    )
    return encoded_df.select("doc_id", *token_digests())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count, at Jaccard similarity 0.8 on word 5-grams."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_language(
        documents, fit_language_model(documents)
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    overlap_df = decontamination.find_benchmark_passages(documents, benchmark)
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of high-confidence kinds, plus all spans."""
    pii_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    spans = F.col("spans")
    return pii_df.select(
        "doc_id",
        *_span_digests(spans, high_confidence_kinds),
        _format_spans(spans).alias("spans"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, treating `source` as owner and the document as repository.

    The per-kind counts and the digest cover the generic kinds, regardless of verdict. `spans` also
    includes tokens from known issuers that are neither examples nor placeholders.
    """
    secrets_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    generic_kinds = [detector.kind for detector in secret_patterns.GENERIC_DETECTORS]

    def is_reported(secret: Column) -> Column:
        return secret.kind.isin(generic_kinds) | secret.verdict.isin(
            secret_scan.LIVE, secret_scan.SHARED
        )

    def count_by_verdict(verdict: str) -> Column:
        matching_secrets = F.filter("secrets", lambda secret: secret.verdict == verdict)
        return F.size(matching_secrets).cast("bigint").alias(f"n_{verdict}")

    return secrets_df.select(
        "doc_id",
        *_span_digests(F.col("secrets"), generic_kinds),
        _format_spans(F.filter("secrets", is_reported)).alias("spans"),
        *map(count_by_verdict, (secret_scan.LIVE, secret_scan.EXAMPLE)),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's code and error, its label's total error, and a codebook digest."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = compressed.codes.withColumn("label", F.struct("label"))
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    label_errors_df, label_count = materialize_with_count(label_errors_df)
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel()))
    return lookup_join(
        codes_df, label_errors_df, "label", label_count, spread_by="vec_id"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def chat_report(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format `conv_id, record` rows, parse the formatted text back, and summarize the result."""
    turns = template.parse(F.col("formatted")).alias("turns")
    loss = template.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    parsed = prevent_inlining(F.struct(turns, loss)).alias("read")
    chats_df = format_chats(records, template).select("conv_id", "formatted", parsed)
    lines = F.transform(
        "read.turns", lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
    )
    return chats_df.select(
        "conv_id",
        F.size("read.turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("read.loss").cast("bigint").alias("loss_chars"),
        F.sha2("read.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the `build_prefix_trie` nodes, each with a digest of the conversations ending there."""
    trie = build_prefix_trie(turns, conversations)
    nodes_df = trie.nodes.join(
        compute_ending_digests(trie.endings), ["conv_id", "depth"], "left"
    )
    return nodes_df.drop("turn_id").fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    """Train a model on two thirds of the documents, holding out the rest for evaluation."""
    return language.train_language_model(documents.where(~_is_held_out()))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE ranks from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(os.path.join(vocabulary_dir, RANK_FILE))


def token_digests() -> list[Column]:
    """Return `n_tokens, ids_sha256, decoded_sha256` for the output of `bpe.encode_and_decode`."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _span_digests(spans: Column, kinds: list[str]) -> list[Column]:
    """Return a span count for each of `kinds`, and a `base_sha256` digest of all those spans."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*selected_kinds))

    counts = (
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds
    )
    return [
        *counts,
        F.sha2(_format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
    ]


def _format_spans(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted_spans, ",")
