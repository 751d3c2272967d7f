"""Tables bucketed and sorted by a key, so that downstream joins and aggregations on that key avoid a shuffle.

Each bucket is read by a single task, so a skewed key would create a straggler. Rows with skewed keys are stored in a
separate partition, which all tasks write and which ``reduce_by_key`` reads as unbucketed Parquet.

Layout metadata is stored alongside the data, so any later session can register the table, with or without a metastore.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.filesystem import StoragePath
from wardline.functions.names import format_table_identifier, named, quoted
from wardline.functions.numbers import flag
from wardline.functions.text import sql_literal
from wardline.operators.frames import union_tables
from wardline.operators.sampling import row_hash
from wardline.sources.schemas import Schema, to_ddl
from wardline.sources.store import catalog_lock

SKEW_FLAG_COLUMN = "has_heavy_key"
LAYOUT_FILE = "_layout.json"
# A key is skewed if its row count exceeds both this and the average bucket size. Affects only load balancing.
MIN_SKEWED_KEY_ROWS = 100_000


@dataclass(frozen=True)
class BucketLayout:
    """Metadata needed to read a set of files as a bucketed table."""

    columns: Schema
    key: str
    buckets: int
    has_heavy_keys: bool


def write_buckets(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int,
    min_heavy_rows: int = MIN_SKEWED_KEY_ROWS,
) -> None:
    """Write a bucketed table to a new path. Tables with the same key type and bucket count join without a shuffle."""
    spark = df.sparkSession
    skewed_hashes = _find_skewed_key_hashes(df, key, buckets, min_heavy_rows)
    is_skewed = F.xxhash64(named(key)).isin(skewed_hashes)
    # Using the bucket ID as the partition ID gives one file per bucket.
    partition_id = F.pmod(
        F.when(is_skewed, row_hash(df)).otherwise(F.hash(named(key))), F.lit(buckets)
    ).cast("int")
    repartitioned_df = df.repartitionById(buckets, partition_id).withColumn(
        SKEW_FLAG_COLUMN, flag(is_skewed)
    )
    writer = (
        repartitioned_df.write.format("parquet")
        .partitionBy(SKEW_FLAG_COLUMN)
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    with _temp_table_name(spark) as table_name:
        writer.option("path", StoragePath(spark, path).qualified()).saveAsTable(
            table_name
        )
    layout = BucketLayout(dict(df.dtypes), key, buckets, bool(skewed_hashes))
    StoragePath(spark, f"{path}/{LAYOUT_FILE}").write_text(json.dumps(asdict(layout)))


class BucketedTable:
    """A bucketed table written by ``write_buckets``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path).qualified()
        self.layout = BucketLayout(
            **json.loads(StoragePath(spark, f"{path}/{LAYOUT_FILE}").read_text())
        )

    def attach(self, table_name: str) -> DataFrame:
        """Register the table in the catalog, replacing any external table of the same name, and return it."""
        catalog = self.spark.catalog
        identifier = format_table_identifier(table_name)
        with catalog_lock:
            if (
                catalog.tableExists(identifier)
                and catalog.getTable(identifier).tableType != "EXTERNAL"
            ):
                raise ValueError(
                    f"{table_name} is a view, or a table whose data replacing it would delete"
                )
            self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
            self._declare(
                identifier, self.path, f"PARTITIONED BY ({SKEW_FLAG_COLUMN} int)"
            )
            catalog.recoverPartitions(identifier)
            return self.spark.table(identifier).drop(SKEW_FLAG_COLUMN)

    def reduce_by_key(
        self, aggregate: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        """Apply an aggregation whose grouping columns include the bucket key, and return the result in parts.

        Non-skewed rows are aggregated within their buckets. Any skewed rows are aggregated across all tasks and
        returned as a second DataFrame.
        """
        # Read by path, since a catalog name could be reassigned to a newer table in the meantime.
        with _temp_table_name(self.spark) as table_name:
            self._declare(table_name, f"{self.path}/{SKEW_FLAG_COLUMN}=0")
            parts = [self.spark.table(table_name)]
        if self.layout.has_heavy_keys:
            parts.append(
                self.spark.read.schema(to_ddl(self.layout.columns)).parquet(
                    f"{self.path}/{SKEW_FLAG_COLUMN}=1"
                )
            )
        return list(map(aggregate, parts))

    def _declare(self, identifier: str, path: str, partition_clause: str = "") -> None:
        key = quoted(self.layout.key)
        self.spark.sql(
            f"CREATE TABLE {identifier} ({to_ddl(self.layout.columns)}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.layout.buckets} BUCKETS LOCATION {sql_literal(path)}"
        )


def join_bucketed_parts(
    left: Sequence[DataFrame], right: Sequence[DataFrame], key: str
) -> DataFrame:
    """Inner join two ``reduce_by_key`` results. Each pair of parts is joined separately to preserve bucketing."""
    return union_tables(
        left_df.join(right_df, key) for left_df, right_df in product(left, right)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. Dropping an external table leaves its files in place.
    """
    table_name = f"wardline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _find_skewed_key_hashes(
    df: DataFrame, key: str, buckets: int, min_rows: int
) -> list[int]:
    """Return the hashes of keys whose row count exceeds both ``min_rows`` and the average bucket size.

    Fewer than ``buckets`` keys can qualify, so the result is safe to collect.
    """
    threshold = max((total_rows := df.count()) / buckets, min_rows)
    if total_rows <= threshold:
        return []
    key_counts_df = df.groupBy(F.xxhash64(named(key))).count()
    return [
        key_hash
        for key_hash, _ in key_counts_df.filter(F.col("count") > threshold).collect()
    ]
