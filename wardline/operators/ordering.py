"""Skew-tolerant row numbers, running totals and lag values.

A plain window sorts an entire group in one task. These operators first sample the input to detect skewed groups,
range-partition those groups into slices of similar size, apply the window within each slice, and propagate one
summary row across each boundary. A group that holds a third of the table then gets a third of the tasks.
The choice of boundaries affects only load balancing, not the result.

``order`` is ascending with nulls first and must be unique within a group. The input is scanned more than once.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import flag, uniform_hash
from wardline.operators.joins import join_lookup
from wardline.session import get_shuffle_partitions

SLICES_PER_TASK = 8
# Caps the size of the boundary list and the per-slice summaries, both of which are sent to every task.
MAX_SLICES = 2**16
# Oversample: gaps between consecutive sampled keys vary widely, but gaps between every eighth key are nearly even.
DRAWS_PER_SLICE = 8
# In a large table only one row in this many is a sampling candidate, which avoids sorting the rest.
ROWS_PER_CANDIDATE = 64
# A table with fewer candidates has only a few hundred rows and is not worth splitting.
MIN_CANDIDATES = 4

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, by: Sequence[str], order: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """For each entry in ``sums``, add the inclusive running sum as ``name`` and the group total as ``name_total``."""
    sliced_df, is_skewed = _slice_large_groups(df, by, order)
    slice_window = Window.partitionBy("_slice", *by).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_exprs, group_exprs = {}, {}
    for name, value in sums.items():
        total_name = f"{name}_total"
        sum_expr = F.sum(F.zeroifnull(value))
        slice_exprs |= {
            name: sum_expr.over(running_window),
            total_name: sum_expr.over(total_window),
        }
        group_exprs |= {
            name: F.col(name) + F.zeroifnull(F.col("_before")[name]),
            total_name: F.coalesce(F.col("_overall")[name], total_name),
        }
    totals_df = sliced_df.withColumns(slice_exprs)
    if is_skewed is not None:
        offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, by, sums))
        totals_df = join_lookup(totals_df, offsets_df, ["_slice", *by]).withColumns(
            group_exprs
        )
    return totals_df.drop("_slice", "_before", "_overall")


def row_numbers(
    df: DataFrame, by: Sequence[str], order: Order, name: str, total: str | None = None
) -> DataFrame:
    """Add a 1-based row number within each group and, if ``total`` is given, a column with the group size."""
    ranked_df = running_totals(df, by, order, {name: F.lit(1)})
    return (
        ranked_df.withColumnRenamed(f"{name}_total", total)
        if total
        else ranked_df.drop(f"{name}_total")
    )


def previous_values(
    df: DataFrame, by: Sequence[str], order: Order, column: str, name: str
) -> DataFrame:
    """Add the value of ``column`` from the previous row in the group, or null for the first row."""
    sliced_df, is_skewed = _slice_large_groups(df, by, order)
    window = Window.partitionBy("_slice", *by).orderBy(*order)
    lagged_df = sliced_df.withColumns(
        {name: F.lag(column).over(window), "_opens": F.row_number().over(window) == 1}
    )
    if is_skewed is not None:
        last_row = F.max_by(
            F.struct(*by, F.col(column).alias("_handed_over")), _sort_key(by, order)
        )
        by_next_slice = sliced_df.filter(is_skewed).groupBy(
            (F.col("_slice") + 1).alias("_slice")
        )
        boundary_df = by_next_slice.agg(last_row.alias("_last")).select(
            "_slice", "_last.*"
        )
        lag_value = F.when(F.col("_opens"), F.col("_handed_over")).otherwise(
            F.col(name)
        )
        lagged_df = join_lookup(
            lagged_df, F.broadcast(boundary_df), ["_slice", *by]
        ).withColumn(name, lag_value)
    return lagged_df.drop("_slice", "_opens", "_handed_over")


def top_rows(
    df: DataFrame, by: Sequence[str], order: Order, n: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank. Here ``order`` may also be descending.

    Each task keeps only its local top rows before the shuffle, so no task has to hold an entire group.
    """
    if not by:
        df = df.orderBy(*order).limit(n)
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank) <= n)


def _sort_key(by: Sequence[str], order: Order) -> Column:
    parts = (F.col(part) if isinstance(part, str) else part for part in (*by, *order))
    return F.struct(
        *(part.alias(f"part_{position}") for position, part in enumerate(parts))
    )


def _slice_large_groups(
    df: DataFrame, by: Sequence[str], order: Order
) -> tuple[DataFrame, Column | None]:
    """Return the rows with a ``_slice`` ID, and a predicate for skewed groups (``None`` if there are none).

    In a skewed group, the slice ID is the number of boundaries at or before the row. Each boundary is an actual
    row, so the group's slice IDs are consecutive. Every other group forms a single slice.
    """
    sort_key = _sort_key(by, order)
    group_hash = F.xxhash64(F.lit(0), *by)
    boundaries = _compute_range_boundaries(_sample_sort_keys(df, sort_key, group_hash))
    if not len(boundaries):
        return df.withColumn("_slice", group_hash), None

    keys = boundaries["key"].combine_chunks()
    skewed_groups = set(boundaries["group"].to_pylist())
    bounds_df = df.sparkSession.createDataFrame(
        pa.table({"cuts": pa.ListArray.from_arrays([0, len(keys)], keys)})
    )
    is_skewed = group_hash.isin(skewed_groups)
    slice_id = F.col("_slice")
    sliced_df = df.withColumns({"_key": sort_key, "_slice": F.when(is_skewed, 0)})
    # Unroll the binary search so that it stays within whole-stage codegen.
    for step in (2**power for power in reversed(range(len(keys).bit_length()))):
        next_boundary = F.get(bounds_df.scalar(), slice_id + (step - 1))
        sliced_df = sliced_df.withColumn(
            "_slice", slice_id + step * flag(next_boundary <= F.col("_key"))
        )
    return (
        sliced_df.withColumn("_slice", F.coalesce(slice_id, group_hash)).drop("_key"),
        is_skewed,
    )


def _sample_sort_keys(df: DataFrame, key: Column, group_hash: Column) -> pa.Table:
    """Return a sorted uniform sample of sort keys and their groups, one from each of a fixed number of hash buckets.

    If the candidates leave most buckets empty, the table is small enough to resample from all of its rows.
    """
    buckets = DRAWS_PER_SLICE * min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )

    def collect_sample(rows_per_candidate: int) -> pa.Table:
        score = (uniform_hash(0, key) * buckets * rows_per_candidate).alias("ticket")
        eligible_df = df.select(
            score, key.alias("key"), group_hash.alias("group")
        ).filter(F.col("ticket") < buckets)
        keys_df = eligible_df.groupBy(F.floor("ticket")).agg(
            F.min(F.struct("ticket", "key", "group")).alias("drawn")
        )
        return (
            keys_df.select("drawn.key", "drawn.group")
            .orderBy("key")
            .limit(buckets)
            .toArrow()
        )

    sample = collect_sample(ROWS_PER_CANDIDATE)
    return collect_sample(1) if MIN_CANDIDATES <= len(sample) < buckets / 2 else sample


def _compute_range_boundaries(sample: pa.Table) -> pa.Table:
    """Select evenly spaced keys, in sample order, from each group with enough samples for at least two slices."""
    positions_by_group = defaultdict(list)
    for position, group in enumerate(sample["group"].to_pylist()):
        positions_by_group[group].append(position)
    boundary_positions = []
    for positions in positions_by_group.values():
        num_slices = len(positions) // DRAWS_PER_SLICE
        boundary_positions += (
            positions[len(positions) * i // num_slices] for i in range(1, num_slices)
        )
    return sample.take(pa.array(sorted(boundary_positions), pa.int64()))


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute offsets (``_before``) and group totals (``_overall``) per skewed slice; at most two rows per boundary."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums_df = sliced_df.groupBy(*by, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets_df = slice_sums_df.select(
        *by,
        "_slice",
        F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in sums)
        ).alias("_before"),
        F.struct(*(F.sum(name).over(group_window).alias(name) for name in sums)).alias(
            "_overall"
        ),
        F.count("*").over(group_window).alias("_slices"),
    )
    return offsets_df.filter(F.col("_slices") > 1).drop("_slices")
