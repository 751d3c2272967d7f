"""Tests for joins with skewed and null join keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, settings
from wardline.operators.frames import inline_table
from wardline.operators.joins import (
    full_outer_join,
    join_all,
    join_suffixed,
    join_lookup,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_lookup_join_is_null_safe(spark):
    df = inline_table(spark, [("a", 1), (None, 2), ("b", 3)], "key string, n int")
    lookup_df = inline_table(
        spark, [("a", "A"), (None, "none")], "key string, label string"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"]),
        [("a", 1, "A"), (None, 2, "none"), ("b", 3, None)],
    )
    with pytest.raises(ValueError):
        join_lookup(df, lookup_df, [])


def test_lookup_against_own_aggregate_uses_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def _side(spark, prefix, counts_by_key):
    rows = [(key, i % 7) for key, count in counts_by_key.items() for i in range(count)]
    return inline_table(spark, rows, f"{prefix}_key bigint, {prefix}_value int")


def test_salted_join_matches_builtin_full_outer_join(spark):
    left = _side(spark, "l", {1: 60, 2: 30, 3: 1, 4: 20, 6: 1, 7: 2, None: 25})
    right = _side(spark, "r", {1: 40, 2: 1, 3: 30, 5: 20, 7: 3, 8: 1, None: 25})
    expected_df = left.join(right, left.l_key == right.r_key, "full")
    assert_same_rows(
        full_outer_join(left, right, "l_key", "r_key", rows_per_lane=3), expected_df
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(300).select(F.lit(1).alias(f"{side}_key"), F.col("id").alias(side))
        for side in "lr"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = full_outer_join(left, right, "l_key", "r_key", rows_per_lane=30)
        rows_per_partition = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == 90_000 and max(rows_per_partition) < 40_000


def test_overlapping_columns_get_suffixes(spark):
    old_df = inline_table(spark, [(1, "a", 5)], "id int, name string, size int")
    new_df = inline_table(spark, [(1, "b")], "id int, name string")
    joined_df = join_suffixed(old_df, new_df, ["id"], ("_old", "_new"))
    assert joined_df.first().asDict() == {
        "id": 1,
        "name_old": "a",
        "size": 5,
        "name_new": "b",
    }


def test_join_all_returns_one_row_per_key(spark):
    dfs = [
        inline_table(spark, [(0, 0), (key, key)], f"id int, v{key} int")
        for key in (1, 2, 3)
    ]
    expected = [
        (0, 0, 0, 0),
        (1, 1, None, None),
        (2, None, 2, None),
        (3, None, None, 3),
    ]
    assert_same_rows(join_all(dfs, ["id"]), expected)
