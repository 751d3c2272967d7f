"""Test that the ordering operators match native window functions and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, settings
from wardline.operators.ordering import (
    previous_values,
    row_numbers,
    running_totals,
    top_rows,
)


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events with half the rows in one group, and nulls in the group key, sort key and values."""
    bucket = F.pmod(F.hash("id"), F.lit(100))
    return spark.range(6_000, numPartitions=3).select(
        "id",
        F.when(bucket < 50, "hot")
        .when(bucket < 90, bucket.cast("string"))
        .alias("group"),
        F.nullif(F.pmod(F.hash("id", F.lit(1)), F.lit(7)), F.lit(0)).alias("tick"),
        F.nullif(F.pmod(F.hash("id", F.lit(2)), F.lit(4)), F.lit(0)).alias("amount"),
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_match_native_window(events, by):
    window = Window.partitionBy(*by)
    expected_df = events.select(
        "*",
        F.zeroifnull(F.sum("amount").over(window.orderBy("tick", "id"))),
        F.sum("amount").over(window),
    )
    assert_same_rows(
        running_totals(events, by, ["tick", "id"], {"sum": F.col("amount")}),
        expected_df,
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_previous_values_match_native_lag(events, by):
    expected_df = events.withColumn(
        "before", F.lag("amount").over(Window.partitionBy(*by).orderBy("tick", "id"))
    )
    assert_same_rows(
        previous_values(events, by, ["tick", "id"], "amount", "before"), expected_df
    )


def test_hot_key_is_split_across_partitions(spark, events):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        numbered_df = row_numbers(events, ["group"], ["tick", "id"], "n")
        result = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result[result.group == "hot"].n) == list(
        range(1, (result.group == "hot").sum() + 1)
    )
    assert result.task.value_counts().max() < 0.2 * len(result)


@pytest.mark.parametrize("size", [6_000, 300_000])
def test_partitions_are_balanced_for_small_and_large_tables(spark, size):
    group_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 20)
    df = spark.range(size, numPartitions=3).withColumn("group", group_key)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 50,
        },
    ):
        numbered_df = row_numbers(df, ["group"], ["id"], "n")
        partition_sizes = (
            numbered_df.select("n", F.spark_partition_id().alias("task"))
            .toPandas()
            .task.value_counts()
        )
    assert partition_sizes.sum() == size
    assert partition_sizes.max() < 2.5 * size / 50


@pytest.mark.parametrize("size", [0, 1])
def test_row_numbers_handles_empty_and_single_row_input(spark, size):
    assert_same_rows(
        row_numbers(spark.range(size), [], ["id"], "n", total="all"), [(0, 1, 1)][:size]
    )


def test_top_rows_applies_partial_limit_before_shuffle(events):
    top_df = top_rows(events, ["group"], [F.desc("id")], 2)
    assert top_df.count() == 2 * events.select("group").distinct().count()
    assert (
        "Partial"
        in get_physical_plan(top_df)
        .partition("Exchange")[2]
        .partition("WindowGroupLimit")[2]
    )
