"""Joins that stay balanced when the join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import named
from wardline.functions.numbers import all_of
from wardline.session import get_shuffle_partitions

# Target rows per salt bucket (lane). A key is salted when either side has more rows for it than this.
ROWS_PER_LANE = 1_000
# Only this many of the hottest keys are salted. Any other key accounts for less than 0.01% of the work.
MAX_SALTED_KEYS = 10_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame to a lookup table with one row per key, such as its own group totals.

    Null keys match each other, as in ``groupBy``; remove them from ``lookup_df`` to leave them unmatched.
    No broadcast is forced. Spark broadcasts the lookup table if its measured size is small, and otherwise splits
    skewed partitions. That optimization requires both sides to be shuffled for the join itself, which the
    null-safe condition ensures even if ``lookup_df`` was just aggregated on the same key.
    """
    if not on:
        raise ValueError("a lookup needs at least one key column")
    key_aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(on)}
    join_condition = all_of(
        named(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join two versions of a table, adding suffixes to disambiguate shared non-key columns."""
    shared_cols = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for df, suffix in zip((left, right), suffixes, strict=True)
    )
    return left.join(right, list(on), how)


def join_all(
    dfs: Iterable[DataFrame], on: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames that each have one row per key, keeping a single set of key columns."""
    return reduce(lambda left, right: left.join(right, list(on), how), dfs)


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Run a salted many-to-many full outer join of DataFrames with disjoint column names. Null keys never match.

    Spark's skew join optimization does not support full outer joins. Here each side's rows for a hot key are split
    into salt buckets, and every pair of left and right buckets is joined separately, so each pair of rows is still
    produced exactly once. Rows with a null key are distributed across partitions.
    """
    salt_counts = F.broadcast(
        _salt_counts_for_hot_keys(left, right, left_key, right_key, rows_per_lane)
    )
    salted_left = _salt_and_replicate(left, left_key, salt_counts, "left", "right")
    salted_right = _salt_and_replicate(right, right_key, salt_counts, "right", "left")
    joined = salted_left.join(
        salted_right, ["_key", "_left_lane", "_right_lane"], "full"
    )

    # A row replicated to an empty salt bucket has matches in other buckets, so do not emit it as unmatched.
    is_matched = named(left_key).isNotNull() & named(right_key).isNotNull()
    key_has_matches = F.coalesce(
        "_left_has_partners", "_right_has_partners", F.lit(False)
    )
    return joined.filter(is_matched | ~key_has_matches).select(
        *map(named, left.columns + right.columns)
    )


def _salt_counts_for_hot_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, rows_per_lane: int
) -> DataFrame:
    keys = left.select(
        named(left_key).alias("_key"), F.lit(True).alias("is_left")
    ).unionByName(
        right.select(named(right_key).alias("_key"), F.lit(False).alias("is_left"))
    )
    key_counts = (
        keys.dropna()
        .groupBy("_key")
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
    )
    join_cost = (F.col("left") + 1.0) * (F.col("right") + 1.0)
    hot_keys = key_counts.filter(F.greatest("left", "right") > rows_per_lane).orderBy(
        join_cost.desc(), "_key"
    )
    max_salts = F.lit(4 * get_shuffle_partitions(left.sparkSession))

    def salt_count(side: str) -> Column:
        return F.least(F.ceil(F.col(side) / rows_per_lane), max_salts).alias(
            f"_{side}_lanes"
        )

    return hot_keys.limit(MAX_SALTED_KEYS).select(
        "_key", salt_count("left"), salt_count("right")
    )


def _salt_and_replicate(
    df: DataFrame, key: str, salt_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side."""
    columns = [named(name) for name in df.columns]
    # The input partition ID distinguishes duplicate rows and, unlike a random number, is stable across retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *columns)
    keyed = df.select("*", named(key).alias("_key"), row_hash.alias("_scatter")).join(
        salt_counts, "_key", "left"
    )
    num_salts, num_other_salts = (
        F.greatest(f"_{name}_lanes", F.lit(1)) for name in (side, other_side)
    )
    salt = F.when(F.col("_key").isNull(), F.col("_scatter")).otherwise(
        F.pmod("_scatter", num_salts)
    )
    return keyed.select(
        *columns,
        "_key",
        salt.alias(f"_{side}_lane"),
        F.explode(F.sequence(F.lit(0), num_other_salts - 1)).alias(
            f"_{other_side}_lane"
        ),
        (F.col(f"_{other_side}_lanes") > 0).alias(f"_{side}_has_partners"),
    )
