"""Licence detection by hashing canonical text, using only built-in Spark functions.

Copies of a licence differ in layout, spelling and copyright holder, and in whether they keep or
fill in the appendix on how to apply it. Canonicalisation removes these differences but preserves
all of the terms, so a copy with an added or changed condition has a different digest.
"""

import json
import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.values import let
from scorebook.llm.corpus import sanitized_text
from scorebook.llm.licence_catalogue import build_licence_variants
from scorebook.operators.scratch import materialize_with_count
from scorebook.operators.skew import lookup_join

# The opening words of licences and notices. These end a copyright statement on the same line.
LICENCE_START_PATTERN = (
    "permission is|permission to|redistribution and|everyone is permitted|this software is"
    "|this source code|this (?:work|project) is|(?:licensed|released|distributed) under|spdx-"
).replace(" ", r"\W+")
# A statement also ends at a sentence boundary, but not after an initial or an abbreviation.
SENTENCE_END_PATTERN = (
    r"(?<=[\p{L}\p{N}]{3}\.)(?<!inc\.|ltd\.|corp\.|[0-9]{4}\.)\h+\p{L}"
)
# A copyright symbol or a year marks a statement anywhere in a line. At the start of a line,
# "copyright" may also be followed by a colon or a name.
COPYRIGHT_SIGN_PATTERN = (
    r"copyright[\h:]*+(?:\(c\)|©|[0-9]{4}|[\[<{]y)|\(c\)\h*+[0-9]{4}|©"
)
COPYRIGHT_HEADING_PATTERN = (
    r"^[^\p{L}\p{N}\n(©]*+copyright"
    r"(?:\h*+:|\h++(?!notice|holder|owner|and\b|or\b|law|licen|on\b)[^\n0-9]{1,60}+[0-9]{4})"
)
COPYRIGHT_STATEMENT_PATTERN = (
    rf"(?m)(?:{COPYRIGHT_SIGN_PATTERN}|{COPYRIGHT_HEADING_PATTERN}).*?(?={LICENCE_START_PATTERN}|{SENTENCE_END_PATTERN}|$)"
    r"(?:[^\p{L}\p{N}]*+all\s+rights\s+reserved)?"
)
# Every copyright statement contains one of these.
COPYRIGHT_KEYWORDS = ("copyright", "(c)", "©")
# The number or letter of a list item, which some copies replace with a bullet. It is anchored to
# the end of the preceding clause, since line starts depend on line wrapping.
LIST_MARKER_PATTERN = (
    r"((?:\A|[.:;])[^\p{L}\p{N}&.:;]*+)(?<![^\s(])(?:[0-9]{1,2}|[a-z])[.)](?=\s)"
)
WORD_PATTERN = r"[\p{L}\p{N}]+|[&©]"

# Spans of canonical text that vary between copies, as (prefix, span, suffix) patterns. The first
# run of letters in each combined pattern is used as a prefilter, so it must occur in every match.
VARIABLE_PARTS = [
    # The copyright holder in the BSD and ISC licences.
    ("neitherthenameof", ".{1,120}?", "northenamesof"),
    ("softwareisprovidedby", ".{1,120}?", "asisandany"),
    ("providedasisand", ".{1,120}?", "disclaimsallwarranties"),
    ("innoeventshall", ".{1,120}?", "beliableforany"),
    # The publisher's address under the title of a GNU licence.
    (
        r"\Agnu[a-z]+license.{1,30}?(?:19[89]|200)[0-9]",
        ".{1,160}?",
        "everyoneispermittedtocopy",
    ),
    # The closing line and the instructions after it, which projects fill in or leave out.
    ("", "endoftermsandconditions", ""),
    ("", "appendixhowtoapplytheapachelicense.{1,2000}?limitationsunderthelicense", ""),
    (
        "warrantyoradditionalliability",
        "licensedunderthe.{1,600}?limitationsunderthelicense",
        "",
    ),
    ("", "appendix", "howtoapplytheseterms"),
    (
        "",
        "howtoapplytheseterms.{1,4000}?"
        "(?:thatsallthereistoit|insteadofthislicense(?:butfirstpleaseread.{1,60}?html)?)",
        "",
    ),
    ("", "addendumhowtousethislicense.{1,2000}?topermittheiruseinfreesoftware", ""),
]

# Spelling variants that licence matching treats as equivalent, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "©": "c",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Return `licence, text` for the built-in licences and notices. Add rows to detect more."""
    rows_json = json.dumps(
        [
            {"licence": licence, "text": text}
            for licence, text in build_licence_variants()
        ]
    )
    parsed = F.from_json(
        F.lit(rows_json), "ARRAY<STRUCT<licence: STRING, text: STRING>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `<licence>.txt` files, as published by SPDX, into `licence, text` rows."""
    reader = spark.read.options(pathGlobFilter="*.txt", recursiveFileLookup=True)
    texts_df = reader.text(folder, wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"\.txt\z", "").alias("licence")
    return texts_df.select(licence, F.col("value").alias("text"))


def normalize_lines(text: Column) -> Column:
    """Split text into lines of lowercase letters and digits with canonical spellings.

    Copyright statements and list markers are removed. So is whitespace, which keeps line wrapping
    and hyphenation, as in "non-commercial", from affecting a match.
    """
    spellings = F.create_map(
        *(F.lit(w) for pair in EQUIVALENT_SPELLINGS.items() for w in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_SPELLINGS), spellings[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        words = F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
        return F.array_join(F.transform(words, normalize_spelling), "")

    # "licence" has too many derived forms to list, such as "sublicenced" and "licencees".
    lowercased = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    terms = _replace_with_prefilter(
        lowercased, COPYRIGHT_STATEMENT_PATTERN, "", *COPYRIGHT_KEYWORDS
    )
    return F.transform(
        F.split(F.regexp_replace(terms, LIST_MARKER_PATTERN, "$1"), "\n"),
        normalize_line,
    )


def to_canonical_text(lines: Column) -> Column:
    """Concatenate normalized lines and remove the `VARIABLE_PARTS`."""

    def remove_variable_part(text: Column, part: tuple[str, str, str]) -> Column:
        pattern = "({}){}(?={})".format(*part)
        return _replace_with_prefilter(
            text, pattern, "$1", re.search("[a-z]+", pattern)[0]
        )

    return reduce(remove_variable_part, VARIABLE_PARTS, F.array_join(lines, ""))


def scan_licences(
    documents: DataFrame, licences_df: DataFrame | None = None
) -> DataFrame:
    """Detect licences and return `doc_id, digest, licence, notices` for every document.

    `digest` is the SHA-256 of the full canonical text (see `to_canonical_text`), and `licence` is
    the known licence with that digest, or null. `notices` is a sorted array of the licences whose
    digest matches an entire paragraph or line. `licences_df` has the same schema as
    `load_builtin_licences`. If several licences share a canonical text, the first by name is used;
    nulls and empty texts are ignored.

    Null text is treated as empty and matches nothing. Long text is hashed in full, provided that it
    and its per-line digests fit within Spark's 2 GB row limit. Rows are deduplicated by `doc_id`,
    which may be null, and canonical text. Other columns are ignored, and empty input gives empty
    output.
    """
    licences_df = (
        load_builtin_licences(documents.sparkSession)
        if licences_df is None
        else licences_df
    )
    canonical_df = licences_df.select(
        "licence", to_canonical_text(normalize_lines(sanitized_text())).alias("text")
    )
    digests = canonical_df.where("text != ''").groupBy(
        F.sha2("text", 256).alias("digest")
    )
    digests, num_digests = materialize_with_count(
        digests.agg(F.min("licence").alias("licence"))
    )

    hashed_df = documents.select(
        "doc_id", F.inline(let(normalize_lines(sanitized_text()), _compute_digests))
    )
    joined_df = lookup_join(
        hashed_df, digests, "digest", num_digests, spread_by="doc_id"
    )
    is_part = F.col("is_part")
    return joined_df.groupBy("doc_id", F.col("text_digest").alias("digest")).agg(
        F.max(F.when(~is_part, F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(is_part, F.col("licence")))).alias("notices"),
    )


def _replace_with_prefilter(
    text: Column, pattern: str, replacement: str, *keywords: str
) -> Column:
    """Replace a regex after a much cheaper substring check. Every match must contain a keyword."""

    def replace_if_has_keyword(text: Column) -> Column:
        has_keyword = reduce(operator.or_, map(text.contains, keywords))
        return F.when(
            has_keyword, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)

    return let(text, replace_if_has_keyword)


def _compute_digests(lines: Column) -> Column:
    """Return the `digest` of the full text and each paragraph and line, each with `text_digest`."""
    paragraphs = F.split(F.array_join(lines, "\n"), "\n\n")
    parts = F.array_union(
        lines, F.transform(paragraphs, lambda p: F.replace(p, F.lit("\n")))
    )

    def build_entries(text_digest: Column) -> Column:
        def build_entry(digest: Column, is_part: bool) -> Column:
            metadata_fields = text_digest.alias("text_digest"), F.lit(is_part).alias(
                "is_part"
            )
            return F.struct(digest.alias("digest"), *metadata_fields)

        part_entries = F.transform(
            parts, lambda part: build_entry(F.sha2(part, 256), True)
        )
        return F.array_append(part_entries, build_entry(text_digest, False))

    return let(F.sha2(to_canonical_text(lines), 256), build_entries)
