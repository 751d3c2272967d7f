"""Test that samples and splits are unbiased and independent of row order and partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of, read_table_rows
from wardline.operators.frames import inline_table
from wardline.operators.sampling import fold_number, sample_rows, train_test_split
from wardline.plans.prescriptions import rx_review_sample
from wardline.plans.study import study_train_test_split


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(500).select((F.col("id") % 200).alias("x"))
    sampled_rows = rows_of(sample_rows(df, 20, seed=1))
    assert len(sampled_rows) == 20
    assert sampled_rows == rows_of(sample_rows(df.repartition(7), 20, seed=1))
    assert sampled_rows != rows_of(sample_rows(df, 20, seed=2))


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    rows = [(1, None), (1, None), (None, 1)]
    assert_same_rows(sample_rows(inline_table(spark, rows, "a int, b int"), 20), rows)


def test_duplicates_are_sampled_as_separate_rows(spark):
    """Sample three rows from each of 2,000 groups containing six identical rows and four unique rows."""
    df = spark.range(20_000).select(
        F.floor(F.col("id") / 10).alias("group"),
        F.greatest(F.col("id") % 10, F.lit(5)).alias("x"),
    )
    sampled_rows = rows_of(sample_rows(df, 3, by=["group"]))
    duplicate_histogram = Counter(
        Counter(group for group, x in sampled_rows if x == 5).values()
    )
    for num_duplicates in (1, 2, 3):
        expected_probability = (
            math.comb(6, num_duplicates)
            * math.comb(4, 3 - num_duplicates)
            / math.comb(10, 3)
        )
        assert duplicate_histogram[num_duplicates] / 2_000 == pytest.approx(
            expected_probability, abs=0.04
        )


def test_prescription_sample_contains_unmodified_source_rows(spark, awkward_data):
    sample_df = rx_review_sample(spark, awkward_data, size=15)
    source_row_counts = Counter(
        repr(
            (
                feed,
                None if row["patient_id"] is None else str(row["patient_id"]),
                *(row[column] for column in sample_df.columns[2:]),
            )
        )
        for feed in ("first", "second")
        for row in read_table_rows(awkward_data, f"rx_{feed}")
    )
    sampled_rows = rows_of(sample_df)
    assert Counter(row[0] for row in sampled_rows) == {"first": 15, "second": 15}
    assert Counter(map(repr, sampled_rows)) <= source_row_counts


@pytest.mark.parametrize("share", [0.2, 0.5])
def test_split_ratio_holds_overall_and_in_each_half(spark, large_sample_data, share):
    splits = [
        split
        for _, split in rows_of(
            study_train_test_split(spark, large_sample_data, test_share=share)
        )
    ]
    for subset in (splits, splits[: len(splits) // 2], splits[len(splits) // 2 :]):
        assert abs(subset.count("test") - share * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )
        assert subset.count("test") + subset.count("train") == len(subset)


def test_split_and_folds_are_deterministic_and_independent(spark):
    def assign_split_and_fold(df):
        return rows_of(
            df.select("id", train_test_split(F.col("id")), fold_number(F.col("id"), 5))
        )

    assignments = assign_split_and_fold(spark.range(5_000, numPartitions=1))
    assert assignments == assign_split_and_fold(spark.range(5_000).repartition(7))
    train_fold_sizes = Counter(
        fold for _, split, fold in assignments if split == "train"
    )
    assert (
        sorted(train_fold_sizes) == [0, 1, 2, 3, 4]
        and min(train_fold_sizes.values()) > 700
    )
