"""Tests for hash tree diffing, pruning of matching buckets and replica repair."""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_transaction,
    write_rows,
)
from wardline.operators.frames import inline_table
from wardline.operators.hash_trees import HashTree, prune_matching_buckets
from wardline.plans import bmi, bmi_sql
from wardline.plans.copies import dispense_copy_repair
from wardline.sources.tables import read_table


def test_hash_tree_detects_subtle_differences_and_ignores_row_order(spark):
    cases = {
        "moved null": ([("a", None, [])], [(None, "a", [])]),
        "moved border": ([("ab", "c", [])], [("a", "bc", [])]),
        "empty or null": ([("", "b", [])], [(None, "b", [])]),
        "nested null": ([("a", "b", [None, 1])], [("a", "b", [1, None])]),
        "other pair": ([("a", "b", [])] * 2, [("c", "d", [])] * 2),
        "swapped cells": (
            [("a", "b", []), ("c", "d", [])],
            [("a", "d", []), ("c", "b", [])],
        ),
        None: ([], [(None, None, None)]),
        "reordered": (
            [("a", None, [1]), ("c", "d", None)],
            [("c", "d", None), ("a", None, [1])],
        ),
    }
    schema = "name string, left string, right string, numbers array<int>"
    sides = (
        [(name, *row) for name, pair in cases.items() for row in pair[side]]
        for side in (0, 1)
    )
    left_tree, right_tree = (
        HashTree.of(inline_table(spark, rows, schema), ["name"]) for rows in sides
    )
    assert {
        name for (name,) in left_tree.unequal_groups(right_tree).collect()
    } == cases.keys() - {"reordered"}


def test_pruning_keeps_only_rows_in_mismatched_buckets(spark):
    old_df = spark.range(20_000).withColumn("value", F.col("id") % 7)
    new_df = old_df.filter("id <> 5").withColumn(
        "value", F.when(F.col("id") != 9, F.col("value"))
    )
    old_ids, new_ids = (
        {row.id for row in df.collect()}
        for df in prune_matching_buckets(old_df, new_df, ["id"], buckets=1000)
    )
    assert old_ids - new_ids == {5} and 9 in new_ids and len(old_ids) < 80


@pytest.mark.parametrize(
    "job", [bmi.snapshot_reconcile_by_key, bmi.contact_snapshots_equal]
)
def test_hash_tree_comparison_matches_reference_sql(spark, awkward_data, job):
    assert_matches_sql(
        job(spark, awkward_data, few_changes=True),
        getattr(bmi_sql, job.__name__.upper()),
        awkward_data,
    )


def overwrite_preserving_metadata(path, content):
    """Overwrite a file's contents while preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(content.ljust(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_repair_is_incremental_and_skips_unchanged_files(spark, tmp_path):
    source_dir = tmp_path / "dispense_log.parquet"
    replica_dir = tmp_path / "copy"
    synced_txn = make_transaction(0, "Refill", 9, machine=7)
    txn1, txn2, txn3 = (make_transaction(i, "Withdrawal", i) for i in (1, 2, 3))
    extra_txn = make_transaction(4, None, None, machine=2)
    late_txn = make_transaction(5, "Refill", 9, on="2020-01-02")

    def write_log_file(folder, name, *rows):
        write_rows(folder / f"{name}.parquet", "dispense_log", rows)

    def reconcile(**options):
        return dispense_copy_repair(
            spark, str(tmp_path), copy=str(replica_dir), **options
        )

    write_log_file(source_dir, "a", txn1, txn2, txn2, txn3)
    write_log_file(replica_dir, "a", txn1, txn1, txn2 | {"amt_remaining": 0}, extra_txn)
    for folder in (source_dir, replica_dir):
        write_log_file(folder, "sound", synced_txn)
    expected_drift = [
        (1, day("2020-01-01"), 3, 3, 2, 2),
        (2, day("2020-01-01"), 0, 1, 0, 1),
    ]
    assert_same_rows(reconcile(repair=False), expected_drift)

    original_bytes = (source_dir / "sound.parquet").read_bytes()
    for folder in (source_dir, replica_dir):
        overwrite_preserving_metadata(
            folder / "sound.parquet", b"deliberately unreadable"
        )
    assert_same_rows(reconcile(), expected_drift)
    write_log_file(source_dir, "b", txn3, late_txn)
    assert_same_rows(reconcile(), [(1, day("2020-01-02"), 1, 0, 1, 0)])
    assert reconcile().isEmpty()

    overwrite_preserving_metadata(replica_dir / "sound.parquet", original_bytes)
    repaired_df = (
        read_table(spark, "unused", "dispense_log", str(replica_dir))
        .drop("uploaded_at")
        .orderBy("line_no")
    )
    assert [row.asDict() for row in repaired_df.collect()] == [
        synced_txn,
        txn1,
        txn2,
        txn3,
        late_txn,
    ]
    with pytest.raises(ValueError, match="must be checked by the same"):
        dispense_copy_repair(
            spark,
            "unused",
            source=str(replica_dir),
            copy=str(replica_dir),
            by=["medication"],
        )
