"""Hash trees for locating differences between two large tables without joining their rows.

A *leaf* summarizes one group by its row count and the sums of two 64-bit row hashes. The sums are independent of row
order but sensitive to duplicates, and are partially aggregated before the shuffle, so groups can be of any size.
A *branch* sums the leaves assigned to it by a hash of the group key. Trees are compared top-down: all branches, then
the leaves of mismatched branches, and only then the rows of mismatched leaves.

The hashes are not cryptographic: they detect accidental differences but do not resist deliberate collisions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from wardline.functions.names import named
from wardline.functions.numbers import any_of, is_in_integers
from wardline.operators.joins import join_lookup
from wardline.scratch import materialize

BRANCH = "_branch"
# Bounds the list of mismatched branches, which is all that a comparison collects to the driver.
BRANCHES = 4096
KEY_BUCKETS = 2**20

_CHECKSUM_COLUMNS = ("_rows", "_first_hash", "_second_hash")


@dataclass(frozen=True)
class HashTree:
    """The ``leaves`` and ``branches`` of a table grouped on the ``by`` columns."""

    by: Sequence[str]
    leaves: DataFrame
    branches: DataFrame

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str]) -> Self:
        """Build the hash tree of a DataFrame in one scan."""
        leaves = materialize(build_leaves(df, by))
        return cls(by, leaves, build_branches(leaves))

    def unequal_groups(self, other: Self) -> DataFrame:
        """Return the groups that differ between the two source tables, including groups present in only one."""
        mismatched = [
            branch
            for (branch,) in _find_mismatched_keys(
                self.branches, other.branches, [BRANCH]
            ).collect()
        ]
        return _find_mismatched_keys(
            *(
                tree.leaves.filter(is_in_integers(BRANCH, mismatched))
                for tree in (self, other)
            ),
            self.by
        )


def build_leaves(df: DataFrame, by: Sequence[str], distinct: bool = False) -> DataFrame:
    """Build one leaf per group. If ``distinct`` is set, deduplicate rows first, shuffling only their hashes."""
    group_cols = list(map(named, by))
    hashed = df.select(*group_cols, F.lit(1), _row_hash(df, 1), _row_hash(df, 2)).toDF(
        *by, *_CHECKSUM_COLUMNS
    )
    leaves = (
        (hashed.distinct() if distinct else hashed)
        .groupBy(*group_cols)
        .agg(*map(_decimal_sum, _CHECKSUM_COLUMNS))
    )
    return leaves.withColumn(BRANCH, F.pmod(F.xxhash64(*group_cols), F.lit(BRANCHES)))


def build_branches(leaves: DataFrame) -> DataFrame:
    """Aggregate the leaf checksums by branch."""
    return leaves.groupBy(BRANCH).agg(*map(_decimal_sum, _CHECKSUM_COLUMNS))


def prune_matching_buckets(
    old: DataFrame, new: DataFrame, key: Sequence[str], buckets: int = KEY_BUCKETS
) -> list[DataFrame]:
    """Filter both DataFrames to the key buckets whose checksums differ.

    A comparison by key finds the same differences in the pruned DataFrames as in the originals, but shuffles only
    the remaining rows. The extra scan is worthwhile when far fewer keys differ than there are buckets.
    """
    bucket = F.pmod(F.xxhash64(*map(named, key)), F.lit(buckets))
    bucketed_dfs = [df.withColumn("_bucket", bucket) for df in (old, new)]
    old_tree, new_tree = (HashTree.of(df, ["_bucket"]) for df in bucketed_dfs)
    mismatched_buckets = materialize(old_tree.unequal_groups(new_tree))
    return [
        join_lookup(df, mismatched_buckets, ["_bucket"], "left_semi").drop("_bucket")
        for df in bucketed_dfs
    ]


def _row_hash(df: DataFrame, seed: int) -> Column:
    """Hash each row, serializing nested values as JSON. Null flags are included because ``xxhash64`` skips nulls."""
    fields = sorted(df.schema, key=lambda field: field.name)
    values = [
        (
            named(field.name)
            if isinstance(field.dataType, AtomicType)
            else F.to_json(named(field.name))
        )
        for field in fields
    ]
    return F.xxhash64(F.lit(seed), *values, *map(F.isnull, values))


def _decimal_sum(name: str) -> Column:
    return F.sum(F.col(name).cast("decimal(38,0)")).alias(name)


def _find_mismatched_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    signed_checksums = left.unionByName(
        right.withColumns({name: -F.col(name) for name in _CHECKSUM_COLUMNS})
    )
    diffs = signed_checksums.groupBy(*map(named, keys)).agg(
        *map(_decimal_sum, _CHECKSUM_COLUMNS)
    )
    return diffs.filter(any_of(F.col(name) != 0 for name in _CHECKSUM_COLUMNS)).select(
        *map(named, keys)
    )
