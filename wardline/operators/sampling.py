"""Deterministic samples and splits that depend only on the seed and the data, not on partitioning or row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import named
from wardline.functions.numbers import uniform_hash
from wardline.operators.joins import join_lookup
from wardline.operators.ordering import top_rows
from wardline.scratch import materialize

DEFAULT_SEED = 5393
TEST_SHARE = 0.2
SAMPLE_BUCKETS = 1_024


def train_test_split(
    key: Column, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Label a key ``test`` with probability ``test_share``, else ``train``. Stable as rows are added or removed."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return F.when(uniform_hash(seed, key) < test_share, "test").otherwise("train")


def fold_number(key: Column, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a 0-based cross-validation fold, independent of the train/test split with the same seed."""
    return F.floor(uniform_hash(seed, key, F.lit("fold")) * num_folds).cast("int")


def sample_rows(
    df: DataFrame, size: int, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows per group without replacement, or all rows if the group has fewer.

    Rows are bucketed by a hash of their values. The first stage uses only bucket sizes to set each bucket's
    quota. Only the few buckets with a nonzero quota are then shuffled for the second sampling stage.
    """
    if size < 1:
        raise ValueError(f"size must be positive, not {size}")
    hashed_df = df.withColumn(
        "_lot", F.floor(uniform_hash(seed, row_hash(df)) * SAMPLE_BUCKETS)
    )
    keys = [*by, "_lot"]
    quotas = (
        _take_random_rows(hashed_df.select(*keys), size, by, seed)
        .groupBy(*keys)
        .agg(F.count("*").alias("_quota"))
    )
    sampled_df = _take_random_rows(
        join_lookup(hashed_df, materialize(quotas), keys, "inner"), size, keys, seed
    )
    return sampled_df.filter(F.col("_draw_no") <= F.col("_quota")).select(
        *map(named, df.columns)
    )


def _take_random_rows(
    df: DataFrame, size: int, by: Sequence[str], seed: int
) -> DataFrame:
    """Return the first ``size`` rows of each group in random order, numbered by ``_draw_no``.

    Each row gets an exponentially distributed sort key and the smallest are selected. Duplicate rows share a hash
    but must be sampled independently, so they are counted and their first few order statistics are generated
    directly: with n duplicates remaining, the gap to the next key is exponential with rate n.
    """
    columns = [named(name) for name in df.columns]
    counts_df = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_identity", row_hash(df))
    )
    exploded_df = counts_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(size))))
    )

    def add_exp_gap(acc: Column, copy_no: Column) -> Column:
        return acc - F.log(uniform_hash(seed, F.col("_identity"), copy_no)) / (
            F.col("_copies") - copy_no + 1
        )

    keyed_df = exploded_df.withColumn(
        "_time", F.aggregate(F.sequence(F.lit(1), "_copy"), F.lit(0.0), add_exp_gap)
    )
    return top_rows(keyed_df, by, ["_time", *columns], size, rank="_draw_no")


def row_hash(df: DataFrame) -> Column:
    """Hash the entire row. ``xxhash64`` skips nulls, so each column's null flag is hashed as well."""
    columns = [named(name) for name in df.columns]
    return F.xxhash64(*columns, *(column.isNull() for column in columns))
