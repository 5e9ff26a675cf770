"""Tests for table store commits and the scratch directory."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from scorebook.operators.parallel import run_concurrently
from scorebook.operators.scratch import (
    materialize,
    run_materialized_steps,
    scratch_scope,
    get_shared_folder,
)
from scorebook.sources.filesystem import Location
from tests.support.tables import collect_tuples


def test_failed_transaction_publishes_nothing(spark, store):
    store.publish(a=spark.range(1), b=spark.range(1))
    failing_df = spark.range(5).where(F.raise_error(F.lit("made-up failure")).isNull())
    with pytest.raises(Exception, match="made-up failure"), store.commit() as txn:
        txn.append(a=spark.range(5))
        assert (txn.read("a").count(), store.latest().read("a").count()) == (6, 1)
        txn.replace(b=failing_df)
    latest = store.latest()
    assert (latest.number, latest.read("a").count(), latest.read("b").count()) == (
        1,
        1,
        1,
    )


def test_readers_have_snapshot_isolation(spark, store):
    old_version = store.publish(a=spark.range(1))
    new_version = store.publish(a=spark.range(7, 8))
    assert (
        collect_tuples(old_version.read("a")),
        collect_tuples(new_version.read("a")),
    ) == ([(0,)], [(7,)])


def test_conflicting_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as txn:
        txn.replace(a=spark.range(1))
        store.publish(a=spark.range(2))
    assert store.latest().read("a").count() == 2


def test_publish_does_not_overwrite_concurrently_created_file(
    spark, tmp_path, monkeypatch
):
    target = Location(spark, str(tmp_path / "100% é" / "1.json"))
    target.publish_text("first")
    monkeypatch.setattr(Location, "exists", lambda location: False)
    with pytest.raises(FileExistsError):
        target.publish_text("second")
    assert target.read_text() == "first"
    assert [file.name for file in (tmp_path / "100% é").iterdir()] == ["1.json"]


def test_publish_succeeds_without_hard_link_support(spark, store, monkeypatch):
    monkeypatch.setattr("os.link", Mock(side_effect=PermissionError))
    assert store.publish(a=spark.range(2)).read("a").count() == 2


def test_reading_unknown_table_raises(store):
    with pytest.raises(ValueError, match="no table 'players'"):
        store.latest().read("players")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [inner_df] = run_concurrently(spark, [lambda: materialize(outer_df)])
        assert inner_df.count() == 3
    assert not any(Location(spark, file).exists() for file in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_materialized_steps_keep_only_input_and_final_result(spark):
    files = []

    def double_ids(df):
        intermediate_df = materialize(df)
        files.extend([df.inputFiles()[0], intermediate_df.inputFiles()[0]])
        return intermediate_df.selectExpr("2 * id AS id")

    assert collect_tuples(
        run_materialized_steps(materialize(spark.range(1, 2)), [double_ids] * 3)
    ) == [(8,)]
    assert [Location(spark, file).exists() for file in files] == [True] + [False] * 5


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
