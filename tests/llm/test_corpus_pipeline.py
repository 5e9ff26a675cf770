"""Test the pipeline stages in sequence on injected cases. The email address and token are fake."""

import pytest

import corpus_pipeline
from scorebook.llm import jobs
from scorebook.operators.scratch import materialize
from tests.llm.support import FOREIGN_TEXTS, make_documents_df, random_text
from tests.support.tables import group_rows, collect_dicts

CONTAMINATED_TEXT = random_text(50, 14)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, CONTAMINATED_TEXT)], ["item_id", "text"])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, folder, odd_rows):
    injected_rows = [
        (20, random_text(20, 90)),
        (21, random_text(20, 90)),
        (22, random_text(20, 92)),
        (23, f"{random_text(23, 40)} {CONTAMINATED_TEXT}"),
        (24, f"{random_text(24, 40)} nobody@example.org token = 'f4111111111111111e'"),
    ]
    rows = [row for row in odd_rows if row[0] != -8] + injected_rows
    docs = make_documents_df(
        spark, rows, "lang", "source", "n_chars", "score", "row", "token_ids"
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        stage_outputs[name] = sorted(
            collect_dicts(docs), key=lambda row: row["doc_id"] or 0
        )

    ids = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in stage_outputs.items()
    }
    assert ids["language_id"] == [None, 4, 4, 5, 5, 9, 20, 21, 22, 23, 24]
    assert ids["near_duplicates"] == [None, 4, 5, 5, 9, 20, 23, 24]
    assert ids["decontamination"] == ids["byte_bpe"] == [None, 4, 5, 5, 9, 20, 24]
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs["personal_data"]
    )
    tokens_by_id = {
        rank: token for token, rank in jobs.load_multilingual_vocabulary().ranks.items()
    }
    decoded_bytes = b"".join(
        map(tokens_by_id.get, stage_outputs["byte_bpe"][-1]["token_ids"])
    )
    assert decoded_bytes.decode() == f"{random_text(24, 40)} <EMAIL> token = '<SECRET>'"


def test_language_filter_keeps_only_known_languages(spark, small_dir):
    source_docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    german_doc = source_docs.where("lang = 'de' AND n_chars > 500").first()
    injected_docs = make_documents_df(
        spark, [(-1, german_doc.text), *((-2, text) for text in FOREIGN_TEXTS)]
    )
    docs = source_docs.unionByName(injected_docs, allowMissingColumns=True)
    actual = collect_dicts(corpus_pipeline.keep_known_languages(spark, docs, small_dir))
    assert [(row["doc_id"], row["lang"]) for row in actual if row["doc_id"] < 0] == [
        (-1, "de")
    ]
    for language, rows in group_rows(collect_dicts(source_docs), "lang").items():
        assert len(group_rows(actual, "lang")[language]) >= 0.98 * len(rows)


def test_empty_input(spark, folder):
    empty_df = make_documents_df(spark, [], "lang", "source", "n_chars")
    empty_df.write.parquet(f"{folder}/documents.parquet")
    assert not corpus_pipeline.run(spark, folder).collect()
