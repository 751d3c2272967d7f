"""Utilities for reading stored tables as streams and persisting deduplication state.

Rows can arrive arbitrarily late, so state is never evicted. It is therefore kept in a partitioned table instead of
Spark's state store, and each batch reads only the partitions it affects.
"""

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardline.filesystem import StoragePath
from wardline.operators.joins import join_lookup
from wardline.operators.sampling import row_hash
from wardline.scratch import (
    discarding_intermediates,
    materialize,
    materialize_with_counts,
)
from wardline.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl
from wardline.sources.store import Store
from wardline.sources.tables import read_table, resolve_table_path
from wardline.sources.upserts import UpsertTable, keep_latest_by_key

BATCHES = 3
# Number of hash partitions in a sorted history. Bounds the list of partition IDs collected for each batch.
HASH_PARTS = 2**22
ROWS_PER_HISTORY_FILE = 100_000
RUNS_PER_MERGE = 8


class _HistoryFile(NamedTuple):
    name: str
    lowest: int
    highest: int
    rows: int


def stream_table(
    spark: SparkSession, data_dir: str, name: str, output: str, batches: int = BATCHES
) -> DataFrame:
    """Read a declared table as a stream, splitting its current files into about ``batches`` micro-batches.

    A Parquet directory is read in place, and files added later are picked up. A single file or a CSV table is staged
    as Parquet under ``output``; if the source has changed, rows missing from the staged copy are appended.
    """
    path = resolve_table_path(spark, data_dir, name)
    if not (path.endswith(".parquet") and StoragePath(spark, path).is_folder()):
        path = _stage_new_rows(
            spark, data_dir, name, Store(spark, f"{output}/input/{name}"), batches
        )
    files_per_batch = max(1, math.ceil(StoragePath(spark, path).file_count() / batches))
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*TABLE_SCHEMAS[name])


def build_foreach_batch_writer(
    stream_df: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer. The last batch may be replayed after a restart."""
    process_with_cleanup = discarding_intermediates()(process_batch)
    return stream_df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{output}/checkpoint"
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Start the queries and wait until they have processed all available data. Stop them all if one fails."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class RowHistory:
    """A stream's deduplicated rows, partitioned by ``partition_expr``, an integer that depends only on ``key``."""

    def __init__(self, output: str, key: Sequence[str], partition_expr: Column):
        self.path = f"{output}/history"
        self.key = list(key)
        self.part = F.coalesce(partition_expr.cast("bigint"), F.lit(0))

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch and return all distinct rows so far for its keys. ``is_new`` flags previously unseen rows.

        Rows are deduplicated only against earlier batch IDs, so replaying a batch returns the same result.
        """
        columns = batch_df.columns
        incoming = materialize(batch_df.distinct())
        with_batch_id = incoming.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows = incoming.withColumn("is_new", F.lit(True))
        if (history := self._recorded_near(with_batch_id)) is not None:
            keys = incoming.select(*self.key).distinct()
            prior_rows = join_lookup(
                history.filter(F.col("batch_id") < batch_id),
                keys,
                self.key,
                "left_semi",
            )
            is_new = (F.min("batch_id") == batch_id).alias("is_new")
            rows = materialize(
                prior_rows.unionByName(with_batch_id).groupBy(*columns).agg(is_new)
            )
        new_rows = rows.filter("is_new").select(
            *columns, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        self._record(new_rows.withColumn("part", self.part))
        return rows

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return sorted(rows.select(self.part).distinct().toArrow()[0].to_pylist())

    def _recorded_near(self, rows: DataFrame) -> DataFrame | None:
        """Read the history for the partitions in ``rows`` (possibly a superset), or ``None`` if there is none."""
        spark = rows.sparkSession
        partition_dirs = {
            f"part={partition_id}" for partition_id in self._parts_of(rows)
        }
        paths = [
            f"{self.path}/{name}"
            for name in StoragePath(spark, self.path).children()
            if name in partition_dirs
        ]
        reader = spark.read.schema(rows.schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("part") if paths else None

    def _record(self, new: DataFrame) -> None:
        new.hint("rebalance", "part").write.parquet(self.path, "append", "part")


class SortedRowHistory(RowHistory):
    """A row history for unordered keys such as patient IDs, where a batch would otherwise scan every partition.

    Rows are stored in runs of files sorted by key hash, with a min/max index for file skipping. A key lookup reads
    about one file per run, regardless of history size. Size-tiered compaction keeps the number of runs small.
    """

    def __init__(
        self,
        output: str,
        key: Sequence[str],
        rows_per_file: int = ROWS_PER_HISTORY_FILE,
    ):
        super().__init__(output, key, F.pmod(F.xxhash64(*key), F.lit(HASH_PARTS)))
        self.rows_per_file = rows_per_file

    def _recorded_near(self, rows: DataFrame) -> DataFrame | None:
        files = chain.from_iterable(self._runs(rows.sparkSession))
        partition_ids = self._parts_of(rows)
        matching_files = (
            file
            for file in files
            if bisect_left(partition_ids, file.lowest)
            < bisect_right(partition_ids, file.highest)
        )
        return self._read(matching_files, like=rows)

    def _record(self, new: DataFrame) -> None:
        spark, runs, files_to_compact, row_count = (
            new.sparkSession,
            self._runs(new.sparkSession),
            [],
            new.count(),
        )
        if not row_count:
            return
        while (
            len(
                tier_runs := [
                    run
                    for run in runs
                    if _compaction_tier(_count_run_rows(run))
                    == _compaction_tier(row_count)
                ]
            )
            + 1
            >= RUNS_PER_MERGE
        ):
            runs = [run for run in runs if run not in tier_runs]
            files_to_compact += chain.from_iterable(tier_runs)
            row_count += sum(map(_count_run_rows, tier_runs))
        rows = (
            new.unionByName(self._read(files_to_compact, like=new))
            if files_to_compact
            else new
        )
        with Store(spark, self.path).commit() as commit:
            # The secondary sort key spreads a hot key's rows across tasks to reduce skew.
            sorted_rows = rows.orderBy("part", row_hash(rows))
            run_dir = commit.path("rows")
            sorted_rows.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
                run_dir
            )
            relative_path = F.concat(
                F.lit(f"{run_dir.removeprefix(self.path)}/"), "_metadata.file_name"
            )
            by_file = (
                spark.read.schema(rows.schema).parquet(run_dir).groupBy(relative_path)
            )
            new_run = by_file.agg(F.min("part"), F.max("part"), F.count("*")).collect()
            StoragePath(spark, commit.path("runs.json")).write_text(
                json.dumps([*runs, new_run])
            )

    def _runs(self, spark: SparkSession) -> list[list[_HistoryFile]]:
        """Load the run index, which is no larger than the file listing Spark would hold to scan the history."""
        if StoragePath(spark, f"{self.path}/part=*").matches_anything():
            raise ValueError(
                f"{self.path} is divided into folders rather than sorted; start a new output"
            )
        latest_commits = Store(spark, self.path).commits()[-1:]
        runs = (
            json.loads(
                StoragePath(spark, latest_commits[0].path("runs.json")).read_text()
            )
            if latest_commits
            else []
        )
        return [list(map(_HistoryFile._make, run)) for run in runs]

    def _read(self, files: Iterable[_HistoryFile], like: DataFrame) -> DataFrame | None:
        paths = [self.path + file.name for file in files]
        return (
            like.sparkSession.read.schema(like.schema).parquet(*paths)
            if paths
            else None
        )


class TotalsTable:
    """A table of totals per key. Each batch upserts the totals it recomputed."""

    def __init__(
        self, spark: SparkSession, output: str, schema: Schema, key: list[str]
    ):
        versioned_schema = {**schema, "batch_id": "bigint"}
        self._table = UpsertTable(
            Store(spark, f"{output}/table"),
            versioned_schema,
            key,
            keep_latest_by_key(key, ["batch_id"]),
        )

    def update(self, totals: DataFrame, batch_id: int) -> None:
        """Upsert a batch's totals. This is idempotent, so a batch can safely be replayed after a restart."""
        self._table.upsert(
            f"batch-{batch_id}",
            totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("batch_id")


def _count_run_rows(run: Iterable[_HistoryFile]) -> int:
    return sum(file.rows for file in run)


def _compaction_tier(rows: int) -> int:
    return int(math.log(rows, RUNS_PER_MERGE))


@discarding_intermediates()
def _stage_new_rows(
    spark: SparkSession, data_dir: str, name: str, versions: Store, batches: int
) -> str:
    """Stage a table's new rows and return the staging path. The row-level diff also completes interrupted updates."""
    staging_path = f"{versions.path}/rows"
    schema = to_ddl(TABLE_SCHEMAS[name])
    source_version = StoragePath(
        spark, resolve_table_path(spark, data_dir, name)
    ).version()
    if [commit.label for commit in versions.commits()[-1:]] != [source_version]:
        new_rows = read_table(spark, data_dir, name)
        if StoragePath(spark, staging_path).exists():
            new_rows = new_rows.exceptAll(
                spark.read.schema(schema)
                .parquet(staging_path)
                .select(*new_rows.columns)
            )
        new_rows, (row_count,) = materialize_with_counts(new_rows, F.lit(True))
        with versions.commit(source_version):
            new_rows.write.option(
                "maxRecordsPerFile", math.ceil(row_count / batches)
            ).parquet(f"{staging_path}/update={uuid.uuid4()}")
    return staging_path
