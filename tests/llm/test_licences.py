"""Test that licence matching ignores cosmetic edits but not changed terms. Holder names are fictitious."""

import hashlib
import re
import textwrap
from importlib import metadata
from pathlib import Path

import pytest

from scorebook.llm import jobs
from scorebook.llm.licence_catalogue import load_published_texts
from scorebook.llm.licences import read_licences, scan_licences
from tests.llm.support import make_documents_df, random_text, plan_uses_python
from tests.support.tables import assert_same_rows, read_table

TEXTS = load_published_texts("texts")
HEADERS = load_published_texts("headers")

# Licence files independent of the catalogue, shipped by the operating system and installed packages.
SYSTEM_LICENCE_FOLDER = Path("/usr/share/common-licenses")
SYSTEM_LICENCE_FILES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}
PACKAGE_LICENCES = {
    "pytest": "MIT",
    "pluggy": "MIT",
    "tiktoken": "MIT",
    "xxhash": "BSD-2-Clause",
}


def assert_recognised(spark, data_dir, cases):
    """Assert that the scan job returns the expected licence for each `(licence, text)` case."""
    documents_df = make_documents_df(
        spark, [(n, text) for n, (_, text) in enumerate(cases)]
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    actual = dict(
        jobs.licence_scan(spark, str(data_dir)).select("doc_id", "licence").collect()
    )
    assert actual == {n: licence for n, (licence, _) in enumerate(cases)}


@pytest.mark.skipif(
    not SYSTEM_LICENCE_FOLDER.is_dir(), reason="this system ships no licence files"
)
def test_recognises_system_licence_files(spark, tmp_path):
    files = [
        (licence, SYSTEM_LICENCE_FOLDER / name)
        for name, licence in SYSTEM_LICENCE_FILES.items()
    ]
    assert_recognised(
        spark, tmp_path, [(name, f.read_text()) for name, f in files if f.exists()]
    )


def test_recognises_package_licences_and_ignores_leading_copyright_statements(
    spark, tmp_path
):
    def read_package_licence(package):
        return next(
            f for f in metadata.files(package) if f.name.startswith("LICENSE")
        ).read_text()

    terms = "Permission" + read_package_licence("pytest").partition("Permission")[2]
    copyright_statements = [
        "Copyright Jane Doe 2020\n\n",
        "Copyright: 2020 Jane\n",
        "Copyright (c) 2020 Jane Doe ",
        "Copyright 2020. J. Doe Ltd. and friends. All rights reserved. ",
    ]
    cases = [
        (licence, read_package_licence(package))
        for package, licence in PACKAGE_LICENCES.items()
    ]
    cases += [("MIT", statement + terms) for statement in copyright_statements]
    cases.append(("MIT", " ".join(read_package_licence("pytest").split())))
    cases.append((None, f"Copyright 2020 Jane Doe. Not for commercial use. {terms}"))
    assert_recognised(spark, tmp_path, cases)


def test_ignores_holders_addresses_and_appendices_but_not_changed_terms(
    spark, tmp_path
):
    apache, gpl, bsd = (
        TEXTS[name] for name in ("Apache-2.0", "GPL-2.0-only", "BSD-3-Clause")
    )
    cases = [
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody, Inc."),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        ("Apache-2.0", apache.partition("END OF TERMS")[0]),
        (
            "Apache-2.0",
            f"{apache.partition('APPENDIX')[0]}© Nobody\n{HEADERS['Apache-2.0']}",
        ),
        (
            "GPL-2.0-only",
            gpl.replace("51 Franklin Street, Fifth Floor", "59 Temple Place"),
        ),
        ("GPL-2.0-only", re.sub("<one line.*>", "Nothing, a tool", gpl)),
        ("GPL-3.0-only", TEXTS["GPL-3.0-only"].partition("END OF TERMS")[0]),
        ("BSD-3-Clause", re.sub("(?i)the copyright holders?", "Nobody, Inc.", bsd)),
        (None, f"{apache}\nYou may not sell the Software."),
        (None, gpl.replace("You may charge a fee", "You may not charge a fee")),
    ]
    assert_recognised(spark, tmp_path, cases)


def test_reads_custom_catalogue_from_files(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\nfreely.")
    documents_df = make_documents_df(spark, [(1, "© 2031 Nobody. Use it, freely!")])
    result_df = scan_licences(documents_df, read_licences(spark, str(tmp_path)))
    assert_same_rows(result_df.select("licence"), [("Own-1.0",)])


def test_full_texts_match_regardless_of_formatting(spark, tmp_path):
    def generate_variants(text):
        yield text.upper()
        yield f"Copyright (c) 2031 A. Nobody\nAll rights reserved.\n\n© Somebody Else\n{text}"
        yield textwrap.indent(text, " * ").replace("\n", "\r\n").replace('"', "“")
        bulleted = re.sub(r"(?<=[.:]\n\n)[0-9]\. ", "- ", text)
        yield textwrap.fill(
            bulleted, 50, break_long_words=False, break_on_hyphens=False
        )
        yield text.replace("icense", "icence").replace(" and ", " & ").replace(
            "http:", "https:"
        )

    catalogue = [*TEXTS.items(), *HEADERS.items()]
    cases = [
        (licence, variant)
        for licence, text in catalogue
        for variant in generate_variants(text)
    ]
    cases.append(
        ("MIT", f"The MIT License (MIT)\n\nCopyright 2031 A. Nobody\n{TEXTS['MIT']}")
    )
    cases.append((None, TEXTS["MIT"].replace("free of charge", "for a fee")))
    cases.append((None, TEXTS["MIT"] + "Not for commercial use."))
    cases.append((None, HEADERS["Apache-2.0"].replace("2.0", "1.1")))
    assert_recognised(spark, tmp_path, cases)


def test_matching_paragraphs_and_lines_are_reported_as_notices(spark):
    text = f"{random_text(1, 30)}\n\n{HEADERS['MPL-2.0']}\ncode\n// SPDX-License-Identifier: ISC\nx"
    rows = [(1, text), (2, "It is not released under the MIT License.")]
    result_df = scan_licences(make_documents_df(spark, rows)).drop("digest")
    assert_same_rows(result_df, [(1, None, ["ISC", "MPL-2.0"]), (2, None, [])])


def test_handles_edge_case_rows_and_custom_licences(spark, small_batches, odd_rows):
    custom_licences = [
        ("B", "Use it, freely."),
        ("A", "use it freely"),
        ("C", None),
        ("D", "--"),
        (None, "x"),
    ]
    catalogue_df = spark.createDataFrame(custom_licences, "licence STRING, text STRING")
    rows = [*odd_rows, (20, "USE IT FREELY!"), (21, "x")]
    result_df = scan_licences(
        make_documents_df(spark, rows, "digest", "licence", "is_part"), catalogue_df
    )
    expected = []
    for doc_id, text in set(rows):
        digest = hashlib.sha256(
            re.sub(r"\W", "", (text or "").lower()).encode()
        ).hexdigest()
        expected.append(
            (doc_id, digest, *(("A", ["A"]) if doc_id == 20 else (None, [])))
        )
    assert_same_rows(result_df, expected)


def test_empty_input(no_documents):
    assert not scan_licences(no_documents).collect()


def test_job_matches_reference(spark, small_dir):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    notices = {
        re.sub(r"\W", "", line.lower()): licence for line, licence in notices.items()
    }
    expected = []
    for row in read_table(small_dir, "documents"):
        lines = {
            re.sub(r"\W", "", line) for line in (row["text"] or "").lower().split("\n")
        }
        expected.append(
            (row["doc_id"], ",".join(sorted(map(notices.get, lines & set(notices)))))
        )
    result_df = jobs.licence_scan(spark, small_dir)
    assert any(names for _, names in expected) and not plan_uses_python(result_df)
    assert_same_rows(result_df.select("doc_id", "notices"), expected)
