"""Exact statistics for histograms, box plots and density plots, at any data size.

Each operator takes a long-format DataFrame with a numeric ``value`` and the ``by`` columns that identify a series,
such as the output of ``summaries.unpivot_numeric_columns``. Values are first aggregated into frequency counts, so
later steps process each distinct value only once.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import join_lookup
from wardline.operators.ordering import running_totals
from wardline.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
GRID_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-12

Bandwidth = Literal["scott", "silverman"] | float


def histogram(df: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Count values in equal-width bins from each series' minimum to its maximum, including empty bins.

    The last bin includes the maximum. A constant series has one bin.
    """
    counts = _count_values(df, by)
    bounds = counts.groupBy(*by).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    last_bin = F.when(value_range > 0, bins - 1).otherwise(0)
    assigned_bin = F.least(
        F.floor(F.try_divide((F.col("value") - low) * bins, value_range)), last_bin
    ).cast("int")

    binned = join_lookup(counts, bounds, by).select(
        *by, "low", "high", assigned_bin.alias("bin_no"), "frequency"
    )
    empty_bins = bounds.select(
        "*",
        F.explode(F.sequence(F.lit(0), last_bin)).alias("bin_no"),
        F.lit(0).alias("frequency"),
    )
    totals = (
        binned.unionByName(empty_bins)
        .groupBy(*by, "low", "high", "bin_no")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return totals.select(
        *by,
        "bin_no",
        (low + bin_no * value_range / bins).alias("bin_low"),
        (low + (bin_no + 1) * value_range / bins).alias("bin_high"),
        "frequency",
    )


def quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named exact quantiles of each series, using linear interpolation.

    Unlike Spark's ``percentile``, this never holds all of a group's distinct values in one task.
    """
    return _quantiles_from_counts(materialize(_count_values(df, by)), by, probabilities)


def box_stats(
    df: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each series.

    Whiskers extend to the furthest values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    counts = materialize(_count_values(df, by))
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        join_lookup(counts, _quantiles_from_counts(counts, by, QUARTILES), by)
        .groupBy(*by, "value_count", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias("outliers"),
        )
    )


def density_curves(
    df: DataFrame,
    by: Sequence[str],
    bandwidth: Bandwidth = "scott",
    num_points: int = GRID_POINTS,
    tail_from: float | None = None,
    is_counted: bool = False,
) -> DataFrame:
    """Estimate each series' Gaussian kernel ``density`` at evenly spaced ``x``. Constant series produce no rows.

    ``bandwidth`` is a rule name or a multiple of the standard deviation. The ``curve`` named ``full`` runs from the
    minimum to the maximum. If ``tail_from`` is set, series that reach it also get a ``tail`` curve starting there.
    Set ``is_counted`` if the input is already aggregated to distinct values with a positive ``frequency``.
    """
    if num_points < 2:
        raise ValueError(f"a curve needs at least two points, not {num_points}")
    starts = {"full": F.col("low")} | (
        {} if tail_from is None else {"tail": F.lit(float(tail_from))}
    )
    curves = F.array(
        *(
            F.struct(F.lit(name).alias("curve"), start.alias("start"))
            for name, start in starts.items()
        )
    )
    start, high = F.col("start"), F.col("high")
    z = (F.col("x") - F.col("value")) / F.col("bandwidth")
    density = F.col("mass") / (
        F.col("value_count") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    counts = df if is_counted else _count_values(df, by)
    return (
        join_lookup(counts, _kernel_settings(counts, by, bandwidth), by, "inner")
        .select("*", F.inline(curves))
        .filter(start <= high)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", start + F.col("point_no") * (high - start) / (num_points - 1))
        .groupBy(*by, "curve", "point_no", "x", "bandwidth", "value_count")
        .agg(F.sum(F.col("frequency") * F.exp(-z * z / 2)).alias("mass"))
        .withColumn(
            "density", F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
        )
        .select(*by, "curve", "point_no", "x", "density", "bandwidth")
    )


def _count_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        df.dropna(subset="value")
        .groupBy(*by, "value")
        .agg(F.count("*").alias("frequency"))
    )


def _quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    cumulative_counts = running_totals(
        counts, by, ["value"], {"reached": F.col("frequency")}
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("reached") > position, F.col("value")))

    def quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return (
        cumulative_counts.withColumnRenamed("reached_total", "value_count")
        .groupBy(*by, "value_count")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def _kernel_settings(
    counts: DataFrame, by: Sequence[str], bandwidth: Bandwidth
) -> DataFrame:
    """Compute the count, minimum, maximum and kernel bandwidth of each non-constant series."""
    value = F.col("value")
    frequency = F.col("frequency")
    means = counts.groupBy(*by).agg(
        (F.sum(frequency * value) / F.sum(frequency)).alias("mean")
    )
    sum_of_squares = F.sum(frequency * (value - F.col("mean")) ** 2)
    stats = (
        join_lookup(counts, means, by)
        .groupBy(*by)
        .agg(
            F.sum(frequency).alias("value_count"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("sd"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    sample_size_factor = F.pow("value_count", -0.2)
    if bandwidth == "scott":
        bandwidth_expr = F.col("sd") * sample_size_factor
    elif bandwidth == "silverman":
        stats = join_lookup(
            stats, _quantiles_from_counts(counts, by, QUARTILES).drop("value_count"), by
        )
        iqr = F.nullifzero(F.col("q3") - F.col("q1"))
        bandwidth_expr = 0.9 * F.least("sd", iqr / 1.34) * sample_size_factor
    elif isinstance(bandwidth, int | float) and bandwidth > 0:
        bandwidth_expr = F.col("sd") * bandwidth
    else:
        raise ValueError(
            f"bandwidth must be 'scott', 'silverman' or a positive number, not {bandwidth!r}"
        )
    return stats.withColumn("bandwidth", bandwidth_expr).filter(
        (F.col("low") < F.col("high")) & (bandwidth_expr > 0)
    )
