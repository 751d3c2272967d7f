"""Exact sets of 64-bit IDs that can be stored, merged and counted without the source rows.

IDs are split into buckets of 32,768 consecutive values, with one row per non-empty bucket. This caps rows at 4 KB,
and even a set with a third of all IDs is distributed across all tasks. As in Roaring bitmaps (Chambi et al., 2016),
a row stores either a dense ``bitmap`` or a sparse list of ``positions``, whichever is smaller. Merging and counting
use Spark's bitmap aggregates and are most efficient for sequential IDs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.names import named

ID_SET_SCHEMA = {"bucket": "bigint", "positions": "array<smallint>", "bitmap": "binary"}
# A position list of this length uses as much space as a bitmap.
MAX_LISTED_POSITIONS = 2048


def build_id_sets(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """Build each group's ID set (``ID_SET_SCHEMA``) from the non-null values of an integer column."""
    value = named(id_col).cast("bigint")
    buckets = df.filter(value.isNotNull()).groupBy(
        *by, F.bitmap_bucket_number(value).alias("bucket")
    )
    positions = buckets.agg(
        F.sort_array(
            F.collect_set(F.bitmap_bit_position(value).cast("smallint"))
        ).alias("positions")
    )
    is_dense = F.size("positions") > MAX_LISTED_POSITIONS
    dense_buckets = (
        positions.filter(is_dense)
        .withColumn("position", F.explode("positions"))
        .groupBy(*by, "bucket")
    )
    bitmaps = dense_buckets.agg(F.bitmap_construct_agg("position").alias("bitmap"))
    return positions.filter(~is_dense).unionByName(bitmaps, allowMissingColumns=True)


def merge_bitmaps(id_sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Union the ID sets within each ``by`` group, returning one ``bitmap`` per ``bucket``."""
    grouped = id_sets.withColumn("position", F.explode_outer("positions")).groupBy(
        *by, "bucket"
    )
    bitmaps = grouped.agg(
        F.array(F.bitmap_construct_agg("position"), F.bitmap_or_agg("bitmap")).alias(
            "both"
        )
    )
    return (
        bitmaps.withColumn("one", F.explode("both"))
        .groupBy(*by, "bucket")
        .agg(F.bitmap_or_agg("one").alias("bitmap"))
    )


def first_appearances(id_sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert ID sets per group and ``step`` (0, 1, ...) into a distinct-count measure for ``range_totals``.

    An ID is counted at the step where it first appears in a range, using a cumulative union from each start step.
    Only steps where a bucket has IDs are processed, and bitmaps are built after the single shuffle.
    """
    bucket_window = Window.partitionBy(*by, "bucket").orderBy("step")
    bitmaps = merge_bitmaps(id_sets.repartition(*by, "bucket"), [*by, "step"])
    exploded = bitmaps.withColumn(
        "steps", F.collect_list("step").over(bucket_window)
    ).select("*", F.posexplode("steps").alias("place", "latest_start"))
    cumulative_window = Window.partitionBy(*by, "bucket", "latest_start").orderBy(
        "step"
    )
    cumulative_counts = exploded.withColumn(
        "ids", F.bitmap_count(F.bitmap_or_agg("bitmap").over(cumulative_window))
    )
    return cumulative_counts.select(
        *by,
        "step",
        F.zeroifnull(F.get("steps", F.col("place") - 1) + 1).alias("earliest_start"),
        "latest_start",
        (F.col("ids") - F.lag("ids", 1, 0).over(cumulative_window)).alias("amount"),
    )


def range_totals(groups: DataFrame, num_steps: int, **measures: DataFrame) -> DataFrame:
    """Sum each measure for every row of ``groups`` and every range of steps from ``start`` to ``step``.

    A measure row contributes its ``amount`` to each of its group's ranges that includes its ``step`` and starts
    between its ``earliest_start`` and ``latest_start``. Ranges with no contributions have a total of 0.
    """
    by = groups.columns
    range_key = [*groups.columns, "start", "step"]
    starts = groups.withColumn(
        "start", F.explode(F.lit(list(range(num_steps))).cast("array<int>"))
    )
    combined = starts.withColumn(
        "step", F.explode(F.sequence("start", F.lit(num_steps - 1)))
    )
    for name, measure_df in measures.items():
        aggregated = measure_df.groupBy(
            *by, "step", "earliest_start", "latest_start"
        ).agg(F.sum("amount").alias(name))
        exploded = aggregated.withColumn(
            "start", F.explode(F.sequence("earliest_start", "latest_start"))
        )
        combined = combined.unionByName(
            exploded.select(*range_key, name), allowMissingColumns=True
        )
    cumulative_window = Window.partitionBy(*by, "start").orderBy("step")
    step_totals = combined.groupBy(*range_key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return step_totals.withColumns(
        {name: F.zeroifnull(F.sum(name).over(cumulative_window)) for name in measures}
    )
