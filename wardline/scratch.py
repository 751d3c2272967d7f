"""Intermediate tables in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.filesystem import StoragePath
from wardline.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_tables_to_discard: ContextVar[list[StoragePath] | None] = ContextVar(
    "tables_to_discard", default=None
)
_scratch_location_by_table: WeakKeyDictionary[DataFrame, StoragePath] = (
    WeakKeyDictionary()
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory, which must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"{(checkpoint_dir or _get_local_temp_dir()).rstrip('/')}/wardline-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    The result survives executor loss, has no upstream lineage, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_location_by_table[materialized_df] = StoragePath(spark, path)
    if (cleanup_paths := _tables_to_discard.get()) is not None:
        cleanup_paths.append(_scratch_location_by_table[materialized_df])
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``materialize``. It must not be read afterwards."""
    _scratch_location_by_table.pop(df).remove()


def materialize_with_counts(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and return it with the row count for each condition, observed during the write."""
    counts = {f"count_{i}": F.count_if(cond) for i, cond in enumerate(conditions)}
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(count.alias(name) for name, count in counts.items()))
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in counts]


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete the tables materialized within a ``with`` block or decorated function when it exits.

    Any result needed afterwards must be collected or written elsewhere before then.
    """
    cleanup_paths = []
    token = _tables_to_discard.set(cleanup_paths)
    try:
        yield
    finally:
        _tables_to_discard.reset(token)
        for path in cleanup_paths:
            path.remove()


@functools.cache
def _get_local_temp_dir() -> str:
    """Return the fallback scratch directory for local mode, readable only by its owner and deleted at process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="wardline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
