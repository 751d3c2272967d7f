"""Tests for store commits, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, get_physical_plan
from wardline.operators.frames import inline_table
from wardline.scratch import discarding_intermediates, materialize, new_scratch_path
from wardline.session import run_concurrently
from wardline.sources.schemas import to_ddl
from wardline.sources.store import Store
from wardline.sources.upserts import UpsertTable, keep_latest_by_key

SCHEMA = {"key": "string", "version": "int", "value": "string"}


def test_readers_see_only_completed_commits(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.latest("numbers")
    for num_rows in (1, 2):
        with store.commit() as commit:
            commit.write("numbers", spark.range(num_rows))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write("numbers", spark.range(9))
        raise InterruptedError

    assert_same_rows(store.latest("numbers"), [(0,), (1,)])
    assert_same_rows(store.history("numbers"), [(0,), (0,), (1,)])


def test_commit_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "numbers").write_text("somebody else's")
    with Store(spark, tmp_path).commit() as commit:
        commit.write("numbers", spark.range(1))
    assert (tmp_path / "numbers").read_text() == "somebody else's"


def test_commit_label_cannot_cause_path_traversal(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    with store.commit("../../elsewhere\n") as commit:
        commit.write("numbers", spark.range(1))
    assert store.labelled("../../elsewhere\n") and not store.labelled("elsewhere")
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_upsert_compacts_and_handles_late_and_duplicate_rows(spark, tmp_path):
    table = UpsertTable(
        Store(spark, tmp_path),
        SCHEMA,
        ["key"],
        keep_latest_by_key(["key"], ["version"]),
        compact_after=2,
    )
    assert table.read().isEmpty()
    first_batch = [("a", 2, "new"), ("b", 1, "x"), ("c", 1, "kept")]
    second_batch = [("b", 2, None)]
    for rows in (first_batch, second_batch):
        table.upsert("batch", inline_table(spark, rows, to_ddl(SCHEMA)))
    assert "Exchange" not in get_physical_plan(table.read())

    table.upsert(
        "batch",
        inline_table(
            spark, [("a", 1, "late"), *second_batch, ("d", 1, "y")], to_ddl(SCHEMA)
        ),
    )
    assert_same_rows(
        table.read(), [("a", 2, "new"), ("b", 2, None), ("c", 1, "kept"), ("d", 1, "y")]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_only_intermediates_created_in_context(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with discarding_intermediates():
        run_concurrently(spark, materialize, [existing_df, existing_df])
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
