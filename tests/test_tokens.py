"""Compare the token-based JSON parser with Python's and Spark's. All documents are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.plans import documents
from scorebook.sources.documents import (
    DOCUMENT_PARTS,
    UNDETERMINED,
    parse_documents,
    parse_in_jvm,
)
from scorebook.sources.tables import TableFolder
from scorebook.sources.tokens import MalformedJsonError, get_minified_source, parse_json
from tests.support.brute_force import read_distinct_files, parse_document
from tests.support.invented import file_row
from tests.support.tables import assert_same_rows, collect_dicts, write_tables

JSON_FRAGMENTS = [
    *'[[]]{{}}::,, \n"\\-.e0',
    '"a"',
    '"a":',
    '"\\u0061":',
    "1",
    "true",
    "null",
    '"\t"',
]
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-99, 99)
    | st.floats(-9, 9)
    | st.text(max_size=3)
)
VALUES = st.recursive(
    SCALARS, lambda v: st.lists(v) | st.dictionaries(st.text(max_size=2), v)
)

thorough_settings = settings(
    max_examples=500, deadline=None, derandomize=True, database=None
)


def nested_arrays(depth):
    return "[" * depth + "]" * depth


def document_with_ball(ball):
    return '{"innings": [{"overs": [{"deliveries": [%s]}]}]}' % ball


def parse_bodies(spark, *bodies):
    rows = [(n, "m.json", body) for n, body in enumerate(bodies)]
    parsed = collect_dicts(
        parse_documents(spark.createDataFrame(rows, ["n", "path", "body"])).sort("n")
    )
    assert [row["status"] for row in parsed] == ["ok"] * len(bodies)
    return parsed


@thorough_settings
@given(VALUES, st.sampled_from([None, 1]), st.integers(0, 3))
def test_values_and_source_text_round_trip(value, indent, depth):
    text = json.dumps(value, indent=indent)
    assert parse_json(text) == value
    assert get_minified_source(parse_json(text, depth), text) == json.dumps(
        value, separators=(",", ":")
    )


@thorough_settings
@given(VALUES, st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=3), st.data())
def test_corrupted_json_is_rejected_exactly_when_stdlib_rejects_it(
    value, fragments, data
):
    text = json.dumps(value)
    offset = data.draw(st.integers(0, len(text)))
    depth = data.draw(st.integers(0, 3))
    text = (
        text[:offset]
        + "".join(fragments)
        + text[offset + data.draw(st.integers(0, 2)) :]
    )
    try:
        expected = json.loads(text, parse_int=float)
    except ValueError:
        with pytest.raises(MalformedJsonError):
            parse_json(text, depth)
    else:
        assert parse_json(text) == expected


def test_duplicate_keys_resolve_to_last_value(spark):
    parsed = parse_bodies(
        spark,
        *(
            '{"info": {"overs": "x", "a": %s, "overs": 20}}' % nested_arrays(n)
            for n in (1, 25, 50_000)
        ),
        r'{"info": {"overs": "x", "overs": 20}}',
        '{"info": 7, "info": {"overs": [], "overs": 20}}',
    )
    assert {row["heading"]["overs"] for row in parsed} == {20}


def test_int_fields_accept_decimal_and_exponent_notation(spark):
    extras = '"extras": {"wides": 2.0, "byes": 1.5, "legbyes": 3e9}'
    int_body, exponent_body = (
        document_with_ball('{"runs": {"total": %s}, %s}' % (n, extras))
        for n in ("6", "0.6e1")
    )
    int_row, exponent_row, decimal_row = parse_bodies(
        spark, int_body, exponent_body, '{"info": {"overs": 20.0}}'
    )
    (ball,) = int_row["balls"]
    assert [ball[name] for name in ("runs_total", "wides", "byes", "leg_byes")] == [
        6,
        2,
        0,
        0,
    ]
    assert exponent_row["balls"] == [ball] and decimal_row["heading"]["overs"] == 20


def test_supports_deeply_nested_untyped_fields_and_long_keys(spark):
    nested, name = nested_arrays(1_200), "é" * 60_000
    ball = '{"batter": {"x": %s, "name": "Ash"}, "extras": {"x": %s, "wides": 1}}' % (
        nested,
        nested,
    )
    object_row, array_row, text_row, long_key_row = parse_bodies(
        spark,
        document_with_ball(ball),
        document_with_ball(
            '{"batter": %s, "extras": %s, "bowler": "\\ud800"}' % (nested, nested)
        ),
        '{"info": {"city": %s, "venue": [ ], "dates": [{"a" : "b c"}], "season": true}}'
        % nested,
        json.dumps({"info": {"registry": {"people": {name: "p1"}}}}),
    )
    balls = [
        (b["batter"], b["wides"], b["bowler"])
        for b in object_row["balls"] + array_row["balls"]
    ]
    assert balls == [("Ash", 1, None), (None, 0, "?")]
    header_values = [
        text_row["heading"][field] for field in ("city", "venue", "date", "season")
    ]
    assert header_values == [nested, "", '{"a":"b c"}', "true"]
    assert long_key_row["people"] == [{"name": name, "registry": "p1"}]


def test_jvm_and_fallback_parsers_return_same_rows(spark, data_dir):
    files_df = TableFolder(spark, data_dir).match_files
    # A mistyped value overridden by a duplicate key makes Spark's parser mark each document
    # UNDETERMINED, which forces the fallback parser.
    fallback_body = F.regexp_replace(
        "body", r'\A\s*\{(?=\s*")', '{"info": 0, "info": null,'
    )
    fallback_df = files_df.withColumn("body", fallback_body)
    assert (
        parse_in_jvm(fallback_df).where(F.col("status") == UNDETERMINED).count()
        > files_df.count() / 2
    )
    columns = ["file_id", "status", *DOCUMENT_PARTS]
    expected = collect_dicts(parse_documents(files_df).select(columns))
    assert_same_rows(parse_documents(fallback_df).select(columns), expected)


def test_common_errors_do_not_need_fallback_parser(spark):
    bodies = [
        '{"info": {',
        "<html>",
        "[{}]",
        '{"info": {"overs": "twenty"}}',
        "{} {}",
        None,
    ]
    files_df = spark.createDataFrame(
        [("m.json", body) for body in bodies], ["path", "body"]
    )
    assert parse_in_jvm(files_df).where(F.col("status") == UNDETERMINED).isEmpty()


def test_parse_errors_include_location_and_message(spark, tmp_path):
    expected_errors = {
        '{"a": 1,\n  "b" 2}': (
            "malformed",
            "line 2, column 3",
            "unexpected '\"b\" 2}'",
        ),
        '{"info": [': ("malformed", "line 1, column 11", "unexpected end"),
        nested_arrays(2_000): ("not_object", "$", "array instead of object"),
        '{"innings": [{}, {"target": {"runs": 1.5}}]}': (
            "mistyped",
            "$.innings[1].target.runs",
            "number instead of int",
        ),
        None: ("empty", None, None),
    }
    files = [file_row(n, body) for n, body in enumerate([*expected_errors, "{}"])]
    errors_df = documents.document_faults(
        spark, write_tables(tmp_path, match_files=files * 2)
    )
    assert_same_rows(
        errors_df.drop("path"),
        [(n, *error) for n, error in enumerate(expected_errors.values())],
    )


def test_every_rejected_file_reports_an_error(spark, data_dir):
    files = [
        file for file in read_distinct_files(data_dir) if file["path"].endswith(".json")
    ]
    rejected_ids = [
        (f["file_id"],) for f in files if parse_document(f["path"], f["body"]) is None
    ]
    errors_df = documents.document_faults(spark, data_dir).where(
        "status = 'empty' OR place != ''"
    )
    assert rejected_ids
    assert_same_rows(errors_df.select("file_id"), rejected_ids)
