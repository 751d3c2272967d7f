"""Table replicas that are verified and repaired incrementally, by group key.

A repair never modifies the replica's base files. It commits the mismatched group keys and their corrected rows to the
sibling directory ``<path>.repairs``, and readers merge them on read. A summary is a persisted hash tree plus an index
from groups to files, so refreshing it or fetching a few groups reads only the relevant files.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.filesystem import StoragePath
from wardline.functions.names import named
from wardline.functions.numbers import is_in_integers
from wardline.operators.hash_trees import BRANCH, HashTree, build_branches, build_leaves
from wardline.operators.joins import join_lookup
from wardline.scratch import materialize
from wardline.sources.store import Commit, Store

# File version ID: a hash of path, size and modification time. A repair counts as a file whose ID is its commit number.
FILE_COLUMN = "_file"


class Replica:
    """The current state of a Parquet file or directory, including its repairs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        file_id = F.xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
        self._listing = spark.read.format("binaryFile").load(self.path).select(file_id)
        self._stored = spark.read.parquet(self.path).withColumn(FILE_COLUMN, file_id)
        self._repairs = _get_repairs_store(spark, self.path)

    def read(self, file_ids: Collection[int] | None = None) -> DataFrame:
        """Read the repaired table. With ``file_ids``, only groups stored entirely in those files are complete."""
        base_df = (
            self._stored
            if file_ids is None
            else self._stored.filter(is_in_integers(FILE_COLUMN, file_ids))
        )
        return apply_repairs(base_df.drop(FILE_COLUMN), self.path)

    def files(self) -> set[int]:
        """Collect the current file IDs without opening any files. The result is no larger than Spark's own listing."""
        return {file_id for (file_id,) in self._listing.collect()} | {
            repair.number for repair in self._repairs.commits()[-1:]
        }

    def holdings(self, by: Sequence[str], file_ids: Collection[int]) -> DataFrame:
        """Return an index of the group keys that each given file contains or repairs."""
        file_index = self._stored.select(*map(named, by), FILE_COLUMN)
        for repair in self._repairs.commits()[-1:]:
            if set((repaired_groups := self._repairs.latest("groups")).columns) != set(
                by
            ):
                raise ValueError(
                    f"{self.path} was repaired by {repaired_groups.columns}, and must be checked by the same"
                )
            file_index = file_index.unionByName(
                repaired_groups.withColumn(FILE_COLUMN, F.lit(repair.number))
            )
        return file_index.filter(is_in_integers(FILE_COLUMN, file_ids)).distinct()

    def replace_groups(self, groups: DataFrame, rows: DataFrame) -> None:
        """Overwrite ``groups`` with ``rows``. Repair commits are cumulative, so readers need only the latest."""
        if self._repairs.commits():
            rows = rows.unionByName(
                join_lookup(
                    self._repairs.latest("rows"), groups, groups.columns, "left_anti"
                )
            )
            groups = groups.unionByName(self._repairs.latest("groups")).distinct()
        with self._repairs.commit("repair") as commit:
            commit.write_all(groups=groups, rows=rows)


def apply_repairs(base_df: DataFrame, path: str) -> DataFrame:
    """Replace any repaired groups in ``base_df``, which was read from ``path``, with their corrected rows."""
    if not (repairs := _get_repairs_store(base_df.sparkSession, path)).commits():
        return base_df
    groups, rows = (
        repairs.read(name, [repairs.newest()]) for name in ("groups", "rows")
    )
    return join_lookup(base_df, groups, groups.columns, "left_anti").unionByName(
        rows.select(*map(named, base_df.columns))
    )


@dataclass(frozen=True)
class ReplicaSummary:
    """A replica's persisted hash ``tree`` and its group-to-file index, ``holdings``."""

    replica: Replica
    tree: HashTree
    holdings: DataFrame

    @classmethod
    def refresh(
        cls, store: Store, replica: Replica, by: Sequence[str], distinct: bool = False
    ) -> Self:
        """Create or incrementally refresh the persisted summary. With ``distinct``, duplicate rows count once.

        Only groups in files added, removed or modified since the last refresh are recomputed.
        """
        label = repr((replica.path, sorted(replica.read().dtypes), list(by), distinct))
        current_files = replica.files()
        previous = store.labelled(label)[-1:]
        previous_files = (
            set(json.loads(_manifest_file(store, previous[0]).read_text()))
            if previous
            else None
        )
        if current_files != previous_files:
            with store.commit(label) as commit:
                if previous:
                    file_index, leaves = cls._read(
                        store, previous[0], replica, by
                    )._updated(previous_files, current_files, distinct)
                else:
                    file_index, leaves = replica.holdings(
                        by, current_files
                    ), build_leaves(replica.read(), by, distinct)
                written = commit.write_all(
                    holdings=file_index, leaves=leaves.sortWithinPartitions(BRANCH)
                )
                commit.write("branches", build_branches(written["leaves"]))
                _manifest_file(store, commit).write_text(
                    json.dumps(sorted(current_files))
                )
        return cls._read(store, store.labelled(label)[-1], replica, by)

    def rows_of(self, groups: DataFrame) -> DataFrame:
        """Return the replica's rows for the given groups, reading only the files that contain them."""
        file_ids = (
            join_lookup(self.holdings, groups, self.tree.by, "left_semi")
            .select(FILE_COLUMN)
            .distinct()
        )
        return join_lookup(
            self.replica.read([file_id for (file_id,) in file_ids.collect()]),
            groups,
            self.tree.by,
            "left_semi",
        )

    @classmethod
    def _read(
        cls, store: Store, commit: Commit, replica: Replica, by: Sequence[str]
    ) -> Self:
        leaves, branches, file_index = (
            store.read(name, [commit]) for name in ("leaves", "branches", "holdings")
        )
        return cls(replica, HashTree(by, leaves, branches), file_index)

    def _updated(
        self, previous_files: set[int], current_files: set[int], distinct: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the file index and tree leaves, updated for the files that were added or removed."""
        by = self.tree.by
        is_removed = is_in_integers(FILE_COLUMN, previous_files - current_files)
        new_entries = materialize(
            self.replica.holdings(by, current_files - previous_files)
        )
        stale_groups = materialize(
            self.holdings.filter(is_removed)
            .unionByName(new_entries)
            .drop(FILE_COLUMN)
            .distinct()
        )
        file_index = self.holdings.filter(~is_removed).unionByName(new_entries)
        new_leaves = build_leaves(
            ReplicaSummary(self.replica, self.tree, file_index).rows_of(stale_groups),
            by,
            distinct,
        )
        return file_index, join_lookup(
            self.tree.leaves, stale_groups, by, "left_anti"
        ).unionByName(new_leaves)


def _get_repairs_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, f"{str(path).rstrip('/')}.repairs")


def _manifest_file(store: Store, commit: Commit) -> StoragePath:
    return StoragePath(store.spark, commit.path("files.json"))
