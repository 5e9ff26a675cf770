"""Test the prefix trie against a dictionary-based reference. All chat turns are synthetic."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from scorebook.llm import jobs
from scorebook.llm.corpus import MAX_DOC_ID
from scorebook.llm.prefix_trie import build_prefix_trie, compute_ending_digests
from scorebook.llm.ternary_tree import ROOT, TernaryTree
from tests.llm.support import with_extra_columns
from tests.support.tables import assert_same_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def group_conversations(rows):
    """Map each conversation ID to its `(role, text)` pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        sort_key = (turn is not None, turn, role or "", text or "")
        turns_by_conv[MAX_DOC_ID if conv_id is None else conv_id].append(sort_key)
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_trie_nodes(conversations):
    ids_by_prefix, nodes = defaultdict(list), {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix, ids in ids_by_prefix.items():
        ending_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(prefix)
        )
        role, text = prefix[-1] if prefix else (None, None)
        nodes[prefix] = {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "ends_sha256": hashlib.sha256(ending_ids.encode()).hexdigest(),
            "has_ending": bool(ending_ids),
            "role": role,
            "text": text,
        } | dict.fromkeys(["n_children", "n_leaves", "saved_tokens"], 0)
        if prefix:
            nodes[prefix[:-1]]["n_children"] += 1
    for prefix, node in nodes.items():
        for ancestor in (nodes[prefix[:depth]] for depth in range(len(prefix) + 1)):
            ancestor["n_leaves"] += not node["n_children"]
            ancestor["saved_tokens"] += (node["n_convs"] - 1) * len(
                (node["text"] or "").encode()
            )
    return list(nodes.values())


def test_ternary_tree_has_one_node_per_prefix_and_is_balanced():
    sequences = [[a, b] for a in range(1_000) for b in range(3)] + [[1_000] * 9_000]
    tree = TernaryTree(sequences)
    prefixes = {ROOT: ()}
    for node, parent, length in tree.walk():
        prefixes[node] = (*prefixes[parent][-1:], tree.symbols[node])
        assert sequences[tree.holders[node]][length - 1] == tree.symbols[node]
    assert len(prefixes) == 1 + 4_000 + 9_000
    assert [list(prefixes[end]) for end in tree.ends] == [
        sequence[-2:] for sequence in sequences
    ]

    level, height = [tree.equal[ROOT]], 0
    while level:
        level = [
            child
            for n in level
            for child in (tree.lower[n], tree.higher[n])
            if child != ROOT
        ]
        height += 1
    assert height <= math.log2(len(sequences)) + 1


def test_nodes_are_unaffected_by_sharding_segmentation_and_skew(
    spark, small_batches, as_if_huge
):
    rng = random.Random(0)
    turn_pool = [
        ("user", "hi"),
        ("user", "hi"),
        ("bot", "hi"),
        ("us", "erhi"),
        ("bot", "é🏏"),
    ]
    chats = [rng.choices(turn_pool, k=rng.randint(1, 6)) for _ in range(120)]
    shared_prefix = rng.choices(turn_pool, k=30)
    chats += [
        shared_prefix[:length] + rng.choices(turn_pool, k=length % 3)
        for length in range(1, 31)
    ]
    chats += [chats[0]] * 60 + [shared_prefix[:8]] * 3
    rng.shuffle(chats)
    rows = [
        (n - 9, position, *turn)
        for n, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA), segment_turns=4, shard_turns=30
    )

    expected = build_trie_nodes(group_conversations(rows))
    assert_same_rows(
        trie.nodes.join(trie.turns, "turn_id", "left").drop("turn_id"), expected
    )
    assert_same_rows(
        compute_ending_digests(trie.endings), [n for n in expected if n["has_ending"]]
    )
    assert trie.endings.where("size(ending) > 30").isEmpty()


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 5, "b", long_text),
        (1, 5, "a", "z"),
        (1, 5, "b", f"{long_text}!"),
        (1, None, None, None),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 1, "a", "z"),
        (2, 2, "b", long_text),
        *[(3, 0, None, "")] * 2,
    ]
    rows += [(None, 0, "a", "z"), (None, 0, "", None)]
    turns_df = with_extra_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "digest", "size", "depth", "row"
    )
    ids_df = spark.createDataFrame([(1,), (10,), (10,), (9,)], "conv_id INT")
    expected = build_trie_nodes(group_conversations(rows) | {9: [], 10: []})
    assert_same_rows(jobs.trie_report(turns_df, ids_df), expected)


@pytest.mark.parametrize("ids", [[], [4]])
def test_empty_turns_input(spark, ids):
    ids_df = spark.createDataFrame([(n,) for n in ids], "conv_id BIGINT")
    result_df = jobs.trie_report(spark.createDataFrame([], TURNS_SCHEMA), ids_df)
    assert_same_rows(result_df, build_trie_nodes(dict.fromkeys(ids, [])))
