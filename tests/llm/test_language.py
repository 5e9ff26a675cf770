"""Test the language model's gradients and its accuracy on held-out texts."""

import math
import zlib

import numpy as np
import pytest

from scorebook.llm import jobs
from scorebook.llm.convnet import ByteConvNet
from scorebook.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import FOREIGN_TEXTS, SYLLABLES, make_documents_df, random_text
from tests.support.tables import assert_same_rows, read_table, collect_dicts

# Three synthetic languages. The last two use the same letters in a different order.
LANGUAGES = {"aa": SYLLABLES, "bb": ["str", "ink", "elm"], "cc": ["rts", "kni", "mle"]}
LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_text(n, 40, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(60)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123 ..."),
        *[rows[0]] * 30,
    ]
    return spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_rows=100, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    float32_network = ByteConvNet.untrained(3, 4, rng)
    *filters, weights, biases = (
        parameter.astype(float) for parameter in float32_network.parameters
    )
    network = ByteConvNet(filters, weights, biases)
    windows = rng.integers(5, size=(6, 20), dtype=np.uint8)
    classes = rng.integers(3, size=6)

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, classes)
    ):
        loss_before = loss()
        step = rng.normal(size=parameter.shape) * 1e-7
        parameter += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_prediction_uses_full_text_and_letterless_rows_are_undetermined(
    spark, small_batches, model, odd_rows
):
    mostly_cc_text = random_text(1, 300, LANGUAGES["bb"]) + random_text(
        2, 150_000, LANGUAGES["cc"]
    )
    rows = [
        *odd_rows,
        (20, mostly_cc_text),
        (21, random_text(99, 6, LANGUAGES["bb"])),
        (22, "12 € ½ 🏏"),
    ]
    predictions = collect_dicts(
        identify_language(make_documents_df(spark, rows, "score", "lang"), model)
    )
    expected = {1: "und", 2: "und", 3: "und", 22: "und", 20: "cc", 21: "bb"}
    assert model.languages == list(LANGUAGES) and len(predictions) == len(rows)
    for row in predictions:
        assert row["doc_id"] == -8 or row["lang_pred"] == expected.get(
            row["doc_id"], "aa"
        )
        assert 0 < row["score"] <= 1 or (row["lang_pred"], row["score"]) == ("und", 0)


def test_filter_drops_low_scoring_documents(spark, model):
    mixed_text = " ".join(
        random_text(1, 900, syllables)[:3_000] for syllables in LANGUAGES.values()
    )
    rows = [(1, random_text(77, 50)), (2, None), (3, "404"), (4, mixed_text)]
    filtered_df = filter_by_language_score(
        make_documents_df(spark, rows, "score"), model
    )
    assert_same_rows(filtered_df, [(*rows[0], "extra")])


def test_predictions_match_pure_python_forward_pass(spark, model):
    *filter_banks, weights, biases = (
        parameter.tolist() for parameter in model.network.parameters
    )

    def predict_window(window):
        max_pooled = [
            max(
                sum(row[byte][n] for row, byte in zip(bank, window[offset:]))
                for offset in offsets
            )
            for bank in filter_banks
            for offsets in [range(len(window) - len(bank) + 1)]
            for n in range(len(bank[0][0]))
        ]
        logits = [
            sum(max(p, 0) * w for p, w in zip(max_pooled, class_weights))
            for class_weights in zip(*weights)
        ]
        exp_logits = [math.exp(logit + bias) for logit, bias in zip(logits, biases)]
        return [x / sum(exp_logits) for x in exp_logits]

    def predict_language(data):
        votes = [0] * len(biases)
        for window in (
            data[offset : offset + 128] for offset in range(0, len(data), 128)
        ):
            letter_count = sum(byte > 127 or chr(byte).isalpha() for byte in window)
            probs = predict_window(window.ljust(128, b"\xff"))
            votes = [vote + letter_count * prob for vote, prob in zip(votes, probs)]
        return model.languages[votes[1:].index(max(votes[1:]))], max(votes[1:]) / sum(
            votes
        )

    mixed_texts = [
        f"{random_text(n, 5 * n)} {random_text(n, 30, LANGUAGES['bb'])}"
        for n in range(0, 12, 3)
    ]
    rows = list(enumerate([*mixed_texts, "é", "x" * 128, FOREIGN_TEXTS[0]]))
    for row in collect_dicts(identify_language(make_documents_df(spark, rows), model)):
        language, score = predict_language(row["text"].encode())
        assert (row["lang_pred"], row["score"]) == (
            language,
            pytest.approx(score, abs=1e-4),
        )


def test_training_uses_full_texts_and_handles_heavily_duplicated_language(spark):
    # One language's texts contain letters only after a long prefix of digits.
    prefixed_rows = [
        ("late", f"{n} " * 900 + random_text(n, 300, LANGUAGES["bb"])) for n in range(9)
    ]
    distinct_rows = [("few", random_text(n, 40)) for n in range(4)]
    duplicated_df = spark.createDataFrame(distinct_rows, LABELLED_SCHEMA).selectExpr(
        "*", "explode(sequence(1, 50000))"
    )
    training_df = spark.createDataFrame(prefixed_rows, LABELLED_SCHEMA).union(
        duplicated_df.drop("col")
    )
    trained_model = train_language_model(training_df, sample_rows=4, steps=150)
    test_rows = [(1, random_text(77, 40)), (2, random_text(77, 40, LANGUAGES["bb"]))]
    result_df = identify_language(
        make_documents_df(spark, test_rows), trained_model
    ).where("score > 0.9")
    assert_same_rows(result_df.select("doc_id", "lang_pred"), [(1, "few"), (2, "late")])


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), sample_rows=100, steps=200
    )
    assert all(
        map(
            np.array_equal, model.network.parameters, retrained_model.network.parameters
        )
    )


def test_empty_model_predicts_undetermined_and_drops_only_letterless_texts(
    spark, model, no_documents
):
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    documents_df = make_documents_df(spark, [(1, "a"), (2, "1")])
    undetermined = [(1, "a", "und", 0.0), (2, "1", "und", 0.0)]
    assert_same_rows(identify_language(documents_df, empty_model), undetermined)
    assert_same_rows(filter_by_language_score(documents_df, empty_model), [(1, "a")])
    assert not identify_language(no_documents, model).collect()


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    labels = {
        r["doc_id"]: r["text"] and r["lang"] for r in read_table(small_dir, "documents")
    }
    predictions = collect_dicts(jobs.document_languages(spark, small_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in predictions
    )
    eval_rows = [
        row for row in predictions if row["held_out"] and labels[row["doc_id"]]
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.97
    )
