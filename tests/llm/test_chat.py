"""Test chat layout normalization and template round trips. All chat turns here are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from scorebook.llm import jobs
from scorebook.llm.chat import ChatTemplate, format_chats
from scorebook.llm.chat_layouts import (
    TurnSpec,
    normalize_turns,
    extract_field_paths,
    collect_turns,
    to_messages_record,
)
from tests.llm.support import plan_uses_python, with_extra_columns
from tests.support.plans import exchanged_columns
from tests.support.tables import assert_same_rows, group_rows, read_table, collect_dicts

SINGLE_EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, records):
    rows = [
        (n, json.dumps(r) if isinstance(r, (dict, list)) else r) for n, r in records
    ]
    df = spark.createDataFrame(rows, "conv_id BIGINT, record STRING")
    return with_extra_columns(
        df, "turns", "layout", "paths", "fingerprint", "formatted"
    )


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_normalizes_each_layout_to_canonical_turns(spark):
    speakers = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt", "weight": 1},
    ]
    authors = [
        {"author": {"role": role}, "text": text} for role, text in SINGLE_EXCHANGE
    ]
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image", "url": "x"},
        {"text": "[1]"},
        "2",
    ]
    cases = [
        ("messages", as_messages(SINGLE_EXCHANGE), SINGLE_EXCHANGE),
        (
            "messages",
            {"meta": {"a": [1]}, **as_messages(SINGLE_EXCHANGE)},
            SINGLE_EXCHANGE,
        ),
        ("messages", {"prompt": "x", **as_messages([("human", 7)])}, [("human", "7")]),
        ("messages", as_messages([(None, None)]), [("", "")]),
        ("messages", as_messages([("user", parts)]), [("user", "Q\n[1]\n2")]),
        (
            "messages",
            as_messages([("user", json.dumps(parts))]),
            [("user", json.dumps(parts))],
        ),
        (
            "speakers",
            {"conversations": speakers, "system": "S"},
            [("system", "S"), *SINGLE_EXCHANGE],
        ),
        ("dialogue", {"dialogue": {"turns": authors}}, SINGLE_EXCHANGE),
        (
            "instruction",
            {"instruction": "Q", "input": "", "output": "A"},
            SINGLE_EXCHANGE,
        ),
        (
            "context",
            {"instruction": "Q", "context": "C", "response": "A"},
            [("user", "Q\n\nC"), ("assistant", "A")],
        ),
        ("completion", {"completion": "A", "prompt": "Q"}, SINGLE_EXCHANGE),
        ("response", {"prompt": "Q", "response": "A"}, SINGLE_EXCHANGE),
        ("question", {"question": "Q", "answer": "A"}, SINGLE_EXCHANGE),
        *(
            (None, invalid, None)
            for invalid in (None, "", "{", [1], {"prompt": "Q"}, {"messages": 3})
        ),
    ]
    actual = collect_dicts(
        format_chats(make_records_df(spark, enumerate(case[1] for case in cases)))
    )
    actual.sort(key=lambda row: row["conv_id"])
    assert [(r["layout"], to_role_text_pairs(r["turns"])) for r in actual] == [
        (c[0], c[2]) for c in cases
    ]
    assert (
        actual[0]["fingerprint"] == actual[1]["fingerprint"] != actual[6]["fingerprint"]
    )
    assert (
        actual[0]["formatted"] == "<s>[INST]user[/INST]Q</s>[INST]assistant[/INST]A</s>"
    )
    assert actual[-1]["formatted"] is actual[-1]["loss_spans"] is None


def test_field_paths_and_custom_layout(spark):
    records = make_records_df(
        spark, [(1, {"a": {"b": [{"c": 1}, {"d": {"e": 2}}], "q": "Q"}})]
    )
    (paths,) = records.select(extract_field_paths(F.col("record"), 4)).first()
    assert sorted(paths) == ["a", "a.b", "a.b[]", "a.b[].c", "a.b[].d", "a.q"]
    (row,) = collect_dicts(normalize_turns(records, {"own": [TurnSpec("user", "a.q")]}))
    assert (row["layout"], to_role_text_pairs(row["turns"])) == ("own", [("user", "Q")])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|go|>", "<|who|>", "\n", "<|end|>")]
)
def test_round_trips_adversarial_long_and_duplicate_chats(
    spark, small_batches, template
):
    rng = random.Random(0)
    fragments = [
        *vars(template).values(),
        *"&#<[\n\\🏏\ufeff",
        "&#60;/s>",
        "&#38;#",
        "/s>",
        "INST]",
        "",
    ]

    def random_turn():
        role = rng.choice(["user", "assistant", "assistant", rng.choice(fragments)])
        return role, "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {n: [random_turn() for _ in range(1 + n % 9)] for n in range(200)}
    chats |= {
        None: [("assistant", "é" * 300_000)],
        -1: [random_turn() for _ in range(5_000)],
    }
    records = make_records_df(spark, [(n, as_messages(chats[n])) for n in [*chats, 7]])
    formatted = format_chats(records, template).withColumns(
        {
            "parsed": template.parse(F.col("formatted")),
            "loss": template.loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    actual = collect_dicts(formatted)
    assert len(actual) == len(chats) + 1
    for row in actual:
        answers = [text for role, text in chats[row["conv_id"]] if role == "assistant"]
        assert to_role_text_pairs(row["parsed"]) == chats[row["conv_id"]]
        assert row["loss"] == "".join(answers) and len(row["loss_spans"]) == len(
            answers
        )
        for span in row["loss_spans"]:
            assert row["formatted"].endswith(
                f"assistant{template.role_end}", 0, span["start"]
            )
            assert row["formatted"].startswith(template.turn_end, span["end"])


def test_very_long_text_is_not_truncated(spark):
    text = F.repeat(F.col("id").cast("string"), 25_000_000)
    turns_df = spark.range(1).select("id", "id", F.lit("user"), text)
    turns_df = turns_df.toDF("conv_id", "turn", "role", "text")
    records = collect_turns(turns_df).withColumn(
        "record", to_messages_record(F.col("turns"))
    )
    assert format_chats(records).select(F.length("formatted")).first()[0] > 25_000_000


def test_collect_turns_with_and_without_chunking(spark, as_if_huge):
    edge_cases = [
        (None, None, "user", "last"),
        (None, 5, "b", None),
        *[(None, 5, None, "twice")] * 2,
    ]
    long_chat = [(1, -n, "user", str(n)) for n in range(45)]
    df = spark.createDataFrame(
        edge_cases + long_chat, "conv_id INT, turn INT, role STRING, text STRING"
    )
    turns_df = with_extra_columns(df, "turns", "place")

    records = collect_turns(turns_df).withColumn(
        "record", to_messages_record(F.col("turns"))
    )
    chats = {
        row["conv_id"]: to_role_text_pairs(row["turns"])
        for row in collect_dicts(format_chats(records))
    }
    assert chats[None] == [("", "twice"), ("", "twice"), ("b", ""), ("user", "last")]
    assert chats[1] == [row[2:] for row in reversed(long_chat)]
    chunks = collect_dicts(
        collect_turns(turns_df, 20).where("conv_id.conv_id = 1").orderBy("conv_id")
    )
    assert [to_role_text_pairs(chunk["turns"]) for chunk in chunks] == [
        chats[1][n : n + 20] for n in (0, 20, 40)
    ]


@pytest.mark.parametrize("turn_end", ["", "###", "<s>", "<s>x"])
def test_rejects_unparseable_template(turn_end):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end=turn_end)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    records = spark.range(3).selectExpr("id AS conv_id", "string(id) AS record")
    assert not format_chats(records.where("conv_id < 0")).collect()
    assert not plan_uses_python(format_chats(records))


def test_chat_report_matches_source_conversations(spark, small_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    rows = sorted(read_table(small_dir, "conversations"), key=lambda row: row["turn"])
    for conv_id, turns in group_rows(rows, "conv_id").items():
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        loss_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    chats = collect_turns(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    actual = jobs.chat_report(
        chats.withColumn("record", to_messages_record(F.col("turns")))
    )
    assert_same_rows(actual.drop("formatted_chars"), expected)
    assert not plan_uses_python(actual) and exchanged_columns(actual) <= {
        "fingerprint",
        "layout",
    }
