"""Sweep-line aggregation of overlapping date intervals, without exploding them into days or self-joining."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import MAX_EPOCH_DAY, to_epoch_day, from_epoch_day

# Orders of magnitude per band. At this width, a decimal can sum ten billion amounts without losing precision.
BAND_DIGITS = 11


def sum_active_amounts(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    days_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Split each group's timeline into segments and sum each amount over the intervals active in each segment.

    An interval covers ``days_col`` days from the date in ``start_col``, capped at the end of year 9999. It is ignored
    if either value is null or the duration is not positive. A segment covers the epoch days in
    ``[from_day, until_day)``. Amounts are added and later subtracted, so use exact types rather than doubles.

    Deltas are aggregated by day before the window, so each window partition has at most one row per calendar day,
    regardless of the number of intervals.
    """
    deltas = _daily_deltas(intervals, by, start_col, days_col, amounts)
    window = Window.partitionBy(*by).orderBy("from_day")
    return deltas.select(
        *by,
        "from_day",
        F.lead("from_day").over(window).alias("until_day"),
        *(F.sum(name).over(window).alias(name) for name in amounts),
    ).filter(F.col("until_day").isNotNull())


def sum_active_double(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    days_col: str,
    amount: Column,
) -> DataFrame:
    """Like ``sum_active_amounts``, but sum a single positive double of any magnitude into ``total``.

    A running sum of doubles would permanently lose small amounts to rounding when combined with large ones. Amounts
    are therefore summed as exact decimals within magnitude bands, and a segment's bands are combined only at the end.
    """
    band = F.floor(
        (F.least(F.greatest(F.log10(amount), F.lit(-100)), F.lit(400)) + 5)
        / BAND_DIGITS
    )
    scale = F.pow(10.0, F.col("band") * BAND_DIGITS)
    scaled_amount = F.nanvl(amount / scale, F.lit(1.0)).cast("decimal(28,21)")
    deltas = _daily_deltas(
        intervals.withColumn("band", band),
        [*by, "band"],
        start_col,
        days_col,
        {"units": scaled_amount},
    )

    # Densify so that every band in a group has a row for each of the group's days.
    bands = F.collect_set("band").over(Window.partitionBy(*by))
    exploded = deltas.withColumn("bands", bands).withColumn(
        "each_band", F.explode("bands")
    )
    band_delta = F.sum(
        F.when(F.col("band") == F.col("each_band"), F.col("units"))
    ).alias("units")
    daily = (
        exploded.groupBy(*by, "each_band", "from_day")
        .agg(band_delta)
        .withColumnRenamed("each_band", "band")
    )
    window = Window.partitionBy(*by, "band").orderBy("from_day")
    running_sum = F.col("level")
    band_totals = daily.withColumns(
        {
            "until_day": F.lead("from_day").over(window),
            "level": F.sum("units").over(window),
        }
    )
    total = F.sum(F.when(running_sum > 0, running_sum * scale).otherwise(0.0)).alias(
        "total"
    )
    return (
        band_totals.dropna(subset="until_day")
        .groupBy(*by, "from_day", "until_day")
        .agg(total)
    )


def number_runs(segments: DataFrame, by: Sequence[str], condition: Column) -> DataFrame:
    """Filter segments by ``condition`` and give consecutive matches the same ``run_no`` (gaps and islands)."""
    running_gap_count = F.count_if(~condition).over(
        Window.partitionBy(*by).orderBy("from_day")
    )
    return segments.withColumn("run_no", running_gap_count).filter(condition)


def date_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``first_day``, ``last_day`` and ``day_count`` of a group of segments."""
    return [
        from_epoch_day(F.min("from_day")).alias("first_day"),
        from_epoch_day(F.max("until_day") - 1).alias("last_day"),
        F.sum(F.col("until_day") - F.col("from_day")).alias("day_count"),
    ]


def _daily_deltas(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    days_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute the net change in each amount for every ``from_day`` on which an interval starts or ends."""
    start_day = to_epoch_day(F.col(start_col))
    end_exclusive = F.least(start_day + F.col(days_col), F.lit(MAX_EPOCH_DAY + 1))
    start_event = F.struct(
        start_day.alias("from_day"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    end_event = F.struct(
        end_exclusive.alias("from_day"),
        *((-amount).alias(name) for name, amount in amounts.items()),
    )
    return (
        intervals.filter((F.col(days_col) > 0) & (start_day <= MAX_EPOCH_DAY))
        .select(*by, F.inline(F.array(start_event, end_event)))
        .groupBy(*by, "from_day")
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )
