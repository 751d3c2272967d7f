"""Approximate aggregations using mergeable sketches, for cases where an exact result would shuffle every row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give distinct counts a standard error of 0.8%.
LOG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Per-task frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, LOG_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    Merging the sketch with itself discards its insertion history, so the estimate does not depend on row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def compute_approx_percentiles(
    df: DataFrame, column: str, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and an observed value near the percentile, per group and ``percentile_no``."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(*by).agg(
        F.count(column).alias("value_count"), estimates.alias("estimates")
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
        "percentile_no", column
    )
    return summary_df.select(*by, "value_count", pairs).select(
        *by, "percentile_no", "value_count", column
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return non-null values found in at least ``min_share`` of rows, with ``approx_rows`` and exact ``total_rows``.

    The count error is under a fifth of that share, so a threshold of ``0.75 * min_share`` includes every frequent
    value and excludes any below ``min_share / 2``. Only the sketches are shuffled, regardless of cardinality.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    # A sketch that tracks m items has an error of at most 3.5 / m of the row count.
    max_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketches_df = (
        df.dropna(subset=column)
        .select(
            column,
            F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_merge_group"),
        )
        .groupBy("_merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", column, max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty partitions do not emit an empty sketch, which Spark cannot serialize.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k_df = merged_df.select(
        "total_rows",
        F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
    )
    return top_k_df.filter(
        F.col("count") >= 0.75 * min_share * F.col("total_rows")
    ).select(
        F.col("item").alias(column), F.col("count").alias("approx_rows"), "total_rows"
    )
