"""Merge-on-read upserts into Parquet tables. Write cost scales with the change rather than the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.filesystem import StoragePath
from wardline.operators.joins import join_lookup
from wardline.sources.schemas import Schema
from wardline.sources.store import Commit, Store

Merge = Callable[[DataFrame], DataFrame]

ROWS = "rows"
FULL_SNAPSHOT_TABLE = "whole"
# Compact into a full snapshot after this many upserts, to bound the number of deltas a reader must merge.
COMPACTION_THRESHOLD = 32


def keep_latest_by_key(key: Sequence[str], version_columns: Sequence[str]) -> Merge:
    """Return a merge function that keeps the row with the highest version for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in key))
        return (
            df.groupBy(*key)
            .agg(F.max_by(values, F.struct(*version_columns)).alias("_row"))
            .select(*key, "_row.*")
        )

    return merge


class UpsertTable:
    """A table stored as its latest full snapshot plus the deltas committed since.

    ``merge`` reduces old and new rows with the same key to the current rows. It must be order-independent and
    idempotent, so that late or replayed changes are safe to apply.
    """

    def __init__(
        self,
        store: Store,
        schema: Schema,
        key: Sequence[str],
        merge: Merge,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.store = store
        self.schema = schema
        self.key = list(key)
        self.merge = merge
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the current rows, merging only the keys that have changed."""
        snapshot, deltas = self._live_commits()
        if not deltas:
            return self.store.read(ROWS, snapshot, self.schema)
        changes = self.store.read(ROWS, deltas, self.schema)
        if not snapshot:
            return self.merge(changes).select(*self.schema)
        snapshot_df = self.store.read(ROWS, snapshot, self.schema)
        changed_keys = changes.select(*self.key).distinct()
        merged = self.merge(
            join_lookup(snapshot_df, changed_keys, self.key, "left_semi").unionByName(
                changes
            )
        )
        return join_lookup(
            snapshot_df, changed_keys, self.key, "left_anti"
        ).unionByName(merged)

    def upsert(self, label: str, changes: DataFrame, **side_tables: DataFrame) -> None:
        """Atomically commit changed rows along with any side tables, such as rejected records."""
        with self.store.commit(label) as commit:
            commit.write_all(**{ROWS: changes.select(*self.schema)}, **side_tables)
        if len(self._live_commits()[1]) >= self.compact_after:
            self.compact()

    def attached(self, name: str, schema: Schema) -> DataFrame:
        """Read the named side table across all upsert commits."""
        return self.store.read(
            name,
            [
                commit
                for commit in self.store.commits()
                if commit.label != FULL_SNAPSHOT_TABLE
            ],
            schema,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing ``df`` as a full snapshot."""
        with self.store.commit(FULL_SNAPSHOT_TABLE) as commit:
            commit.write(ROWS, df.select(*self.schema))

    def compact(self) -> None:
        """Write the current rows as a full Parquet snapshot, unless there are no deltas to merge."""
        if self._live_commits()[1]:
            self.replace(self.read())

    def compact_if_outgrown(self) -> None:
        """Compact once the deltas are larger than the snapshot, so a small change never rewrites the table."""
        snapshot_size, delta_size = (
            sum(
                StoragePath(self.store.spark, commit.path(ROWS)).size()
                for commit in commits
            )
            for commits in self._live_commits()
        )
        if delta_size > snapshot_size:
            self.compact()

    def _live_commits(self) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot commit, if any, and the delta commits after it."""
        commits = self.store.commits()
        snapshot = [
            commit for commit in commits if commit.label == FULL_SNAPSHOT_TABLE
        ][-1:]
        return snapshot, (
            commits[commits.index(snapshot[0]) + 1 :] if snapshot else commits
        )
