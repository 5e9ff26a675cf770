"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from scorebook.llm import jaccard, jobs
from scorebook.llm.cliques import get_block_pairs, assign_blocks_by_clique
from scorebook.llm.forest import Forest, Leaves
from scorebook.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from scorebook.operators.scratch import materialize
from tests.llm.support import make_documents_df, random_text, random_words
from tests.support.graphs import components_of
from tests.support.tables import assert_same_rows, read_table, collect_dicts


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_clusters(rows):
    rows = list(set(rows))
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [(n, n) for n in range(len(rows))]
    degrees = [0] * len(rows)
    for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2):
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                edges.append((m, n))
                degrees[m], degrees[n] = degrees[m] + 1, degrees[n] + 1
    return [
        (
            rows[n][0],
            min({rows[m][0] for m in members} - {None}, default=None),
            degrees[n],
        )
        for n, members in components_of(edges).items()
    ]


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.randrange(10**6)}"
    return edited


def test_clusters_large_groups_chains_ties_and_edge_cases(
    spark, small_batches, odd_rows
):
    rng, original, chain_words = (
        random.Random(0),
        random_words(20, 120),
        random_words(21, 100),
    )
    texts = [
        " ".join(apply_random_edits(original, rng.randrange(4), rng)) for _ in range(90)
    ]
    texts += [
        " ".join(chain_words := apply_random_edits(chain_words, 2, rng))
        for _ in range(15)
    ]
    texts += [f"{random_text(22, 60)} {random_text(100 + n, 30)}" for n in range(25)]
    # Pairs exactly at the threshold, just below it, and differing only in case and whitespace.
    texts += [
        random_text(23, 12),
        random_text(23, 14),
        random_text(24, 11),
        random_text(24, 13),
        "Two  words",
        "two WORDS",
    ]
    rows = [
        *odd_rows,
        *enumerate(texts, 100),
        (None, texts[0]),
        (10, random_text(9, 29_000)),
    ]
    documents_df = make_documents_df(
        spark, rows, "digest", "set_no", "label", "n_links", "sketch"
    )
    assert_same_rows(
        cluster_near_duplicates(documents_df, block_sets=16), expected_clusters(rows)
    )


def test_cliques_preserve_edges_to_non_members_and_other_cliques(spark):
    rng = random.Random(1)
    original = random_words(30, 200)
    variant = apply_random_edits(original, 3, rng)
    texts = [
        " ".join(apply_random_edits(original, rng.choice([1, 1, 2, 2, 3, 5]), rng))
        for _ in range(200)
    ]
    texts += [" ".join(apply_random_edits(variant, 1, rng)) for _ in range(120)]
    rows = list(enumerate(texts + texts[::7]))
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), block_sets=32),
        expected_clusters(rows),
    )


def test_template_variants_are_verified_once_per_edit_position(spark, monkeypatch):
    original_verify = jaccard._verify_tiles
    verified_counts = []

    def verify_spy(members, seats, forest):
        verified_counts.append(seats.select("set_no").distinct().count())
        return original_verify(members, seats, forest)

    monkeypatch.setattr(jaccard, "_verify_tiles", verify_spy)
    rng = random.Random(2)
    template = random_words(40, 80)
    short_template = random_words(41, 30)
    texts = [" ".join(apply_random_edits(template, 1, rng)) for _ in range(700)]
    # Variants with a different middle word fall below the threshold; those with a different last word match.
    texts += [
        " ".join([*short_template[:15], str(n), *short_template[16:]])
        for n in range(40)
    ]
    texts += [f"{random_text(42, 30)} {n}" for n in range(40)]
    rows = list(enumerate(texts + texts[::50]))
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, rows)), expected_clusters(rows)
    )
    assert verified_counts[0] <= len(template) + 2


def test_clique_blocks_are_compared_only_with_non_members(spark):
    # The clique centre is shingles 0 to 99. Set 0 is just outside its radius and set 1 just inside.
    shingle_sets = [range(89), range(90), *([*range(100), -n] for n in range(2, 200))]
    rows = [
        (0, 7, n // 10, n, list(shingle_set), 1.0)
        for n, shingle_set in enumerate(shingle_sets)
    ]
    df = spark.createDataFrame(
        rows, ["tree", "node", "block", "set_no", "shingles", "room"]
    )
    df = materialize(df)
    assignments_df, cliques_df = assign_blocks_by_clique(
        df, df.drop("tree", "node", "block"), 0.8, 10
    )
    assert_same_rows(cliques_df.select("set_no"), [(n,) for n in range(1, 200)])

    block_by_set = {
        row["set_no"]: row["block"] for row in collect_dicts(assignments_df)
    }
    pairs = [
        (row["block"], row["rival"])
        for row in collect_dicts(get_block_pairs(assignments_df))
    ]
    blocks = set(block_by_set.values())
    assert len(block_by_set) == 200 and len(blocks) == 21
    assert sorted(pairs) == sorted(
        p for p in product(blocks, repeat=2) if block_by_set[0] in p
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = random_text(1, 80)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, "row", "doc_key", "a.b")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "doc_key", "a.b"]
    assert_same_rows(
        deduplicated_df,
        [(*row, "extra", "extra", "extra") for row in (rows[1], *rows[4:])],
    )


def test_empty_input(no_documents):
    assert not cluster_near_duplicates(no_documents).collect()


def test_job_matches_reference(spark, small_dir):
    expected = expected_clusters(
        [(row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")]
    )
    assert_same_rows(jobs.near_duplicate_classes(spark, small_dir), expected)


def test_highly_similar_pairs_are_found_at_full_prefix_depth(spark, caplog):
    caplog.set_level("INFO", jaccard.__name__)
    rows = [
        (2 * n + variant, random_text(n, 90 + variant))
        for n in range(900)
        for variant in (0, 1)
    ]
    result_df = cluster_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        result_df, [(doc_id, doc_id - doc_id % 2, 1) for doc_id, _ in rows]
    )
    [(depth, recall)] = [
        record.args for record in caplog.records if record.name == jaccard.__name__
    ]
    assert depth == 8 and recall >= Forest().recall


def test_search_depth_decreases_until_measured_recall_meets_target():
    forest = Forest()
    high_similarity = [(8, 0.97, 5_000)]
    mixed_similarity = [(8, 0.97, 5_000), (8, 0.8, 100)]
    assert [
        *map(
            forest.search_depth,
            (high_similarity, mixed_similarity, [*high_similarity, (5, 0.9, 1)]),
        )
    ] == [8, 6, 5]
    assert (
        forest.measured_recall(mixed_similarity, 7)
        < forest.recall
        <= forest.measured_recall(mixed_similarity, 6)
    )
    assert forest.search_depth([]) == forest.safe_depth()


def test_safe_depth_depends_on_target_recall_and_set_size():
    forests = [Forest(recall=recall, trees=24) for recall in (0.9, 0.999, 0.9999)]
    assert [forest.safe_depth() for forest in forests] == [8, 6, 5]
    assert [forests[-1].safe_depth(size) for size in (3, 7, 6, 4, 500)] == [
        8,
        7,
        6,
        5,
        5,
    ]
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(threshold=0.1, trees=2)


def test_pairs_at_threshold_match_at_most_once_with_target_recall():
    forest = Forest(recall=0.9, trees=8)
    rng = np.random.default_rng(0)
    match_counts = []
    for _ in range(1_000):
        hashes = rng.integers(2**64, size=100, dtype=np.uint64)
        depths = np.array([forest.safe_depth(90)])
        a, b = (
            Leaves(forest.labels(subset)[None], depths)
            for subset in (hashes[:90], hashes[10:])
        )
        match_counts.append(
            sum(a.first_met(b, tree).item() for tree in range(forest.trees))
        )
    assert max(match_counts) == 1 and np.mean(match_counts) >= 0.89
