"""Document keys and helpers for joining per-document results back to the input rows.

IDs may be null or duplicated, so a document is identified by both its ID and its text. Rows that match on both are the
same document and share all results. Documents are ordered by ID, nulls last, with ties broken by a hash of the text.
"""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import join_lookup
from wardline.scratch import discarding_intermediates, materialize

KEY = ("doc_order", "doc_digest")
KEY_SCHEMA = "doc_order bigint, doc_digest bigint"
LAST_ORDER = 2**63 - 1

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_key() -> list[Column]:
    """Build the non-null ``KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(LAST_ORDER)).alias("doc_order"),
        F.xxhash64(doc_id, "text").alias("doc_digest"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``KEY`` and ``text``, to avoid name collisions with an operator's internal columns."""
    return docs.select(*document_key(), F.col("text").cast("string").alias("text"))


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and join it to ``results``, which must be unique on ``KEY``."""
    return join_lookup(
        docs.select(*document_key(), F.struct("*").alias("doc")), results, KEY, how
    ).drop(*KEY)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory and immediately clean up its shuffle files.

    Otherwise they stay on the executors' disks until the next garbage collection and accumulate across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def storing_only_result[**Arguments](
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a step to materialize its result with ``stored`` and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with discarding_intermediates():
            return caller_context.run(stored, step(*args, **kwargs))

    return wrapper
