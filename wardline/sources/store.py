"""Atomic, versioned job outputs. A rerun supersedes earlier output without deleting it.

An output directory has one subdirectory per run or batch, containing that run's named tables::

    output/000002-run-5f0c1a9e/contacts/...
    output/_commits/000002-run-5f0c1a9e

A subdirectory is committed once its marker exists under ``_commits``. A failed run leaves no marker, so readers keep
seeing the previous result and the next run starts over. Concurrent writers to one directory are not supported.
"""

import hashlib
import logging
import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardline.filesystem import StoragePath
from wardline.functions.names import format_table_identifier, named, quoted
from wardline.operators.frames import inline_table
from wardline.scratch import new_scratch_path
from wardline.session import run_concurrently
from wardline.sources.schemas import Schema, to_ddl

logger = logging.getLogger(__name__)

_COMMIT_NAME = re.compile(r"(\d+)-(.+)-[0-9a-f]{8}")
# Spark replaces a view or table by dropping and recreating it, which is not thread-safe.
catalog_lock = threading.Lock()


@dataclass(frozen=True)
class Commit:
    """The named tables written by one run or batch."""

    number: int
    label: str
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(named, df.columns))
        )

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently with ``write`` and return them by name."""
        spark = next(iter(tables.values())).sparkSession
        return dict(
            run_concurrently(
                spark, lambda name: (name, self.write(name, tables[name])), tables
            )
        )


class Store:
    """A versioned output directory. Defaults to a new directory in shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        matches = filter(
            None,
            map(
                _COMMIT_NAME.fullmatch,
                StoragePath(self.spark, f"{self.path}/_commits").children(),
            ),
        )
        commits = (
            Commit(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )
        return sorted(commits, key=lambda commit: commit.number)

    def newest(self) -> Commit:
        """Return the latest completed commit, or raise ``FileNotFoundError`` if there is none."""
        if not (commits := self.commits()):
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return commits[-1]

    def labelled(self, label: str) -> list[Commit]:
        """List the completed commits with the given label, oldest first."""
        return [
            commit
            for commit in self.commits()
            if commit.label == _sanitize_label(label)
        ]

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Commit]:
        """Open a commit for writing. It becomes visible only if the block exits without an exception."""
        number = max((commit.number for commit in self.commits()), default=0) + 1
        name = f"{number:06d}-{_sanitize_label(label)}-{uuid.uuid4().hex[:8]}"
        yield Commit(number, _sanitize_label(label), f"{self.path}/{name}")
        StoragePath(self.spark, f"{self.path}/_commits/{name}").create_empty()
        logger.info("committed %s/%s", self.path, name)

    def latest(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a snapshot table from the latest commit."""
        return self.read(name, self.commits()[-1:], schema)

    def history(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read an append-only table across all commits."""
        return self.read(name, self.commits(), schema)

    def read(
        self, name: str, commits: Sequence[Commit], schema: Schema | None = None
    ) -> DataFrame:
        """Read a table from the given commits. With a schema but no commits, return an empty DataFrame."""
        if not commits and schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        if not commits:
            return inline_table(self.spark, [], to_ddl(schema))
        # Each commit is a separate partition root, which Spark would otherwise reject as conflicting directories.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        paths = [commit.path(name) for commit in commits]
        return (
            reader.schema(to_ddl(schema)).parquet(*paths).select(*schema)
            if schema
            else reader.parquet(*paths)
        )


def publish_to_catalog(df: DataFrame, table_name: str, path: str) -> None:
    """Create or replace a catalog view over the table written to ``path``."""
    spark = df.sparkSession
    types = {quoted(name): data_type for name, data_type in df.dtypes}
    # An empty partitioned table has no data files from which to infer the view's schema.
    has_files = StoragePath(spark, f"{path}/[^_.]*").matches_anything()
    columns = (
        f"CAST({name if has_files else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in types.items()
    )
    source_clause = (
        f"FROM parquet.{quoted(StoragePath(spark, path).qualified())}"
        if has_files
        else "WHERE false"
    )
    with catalog_lock:
        spark.sql(
            f"CREATE OR REPLACE VIEW {format_table_identifier(table_name)} AS SELECT {', '.join(columns)} {source_clause}"
        )


def _sanitize_label(label: str) -> str:
    """Replace a label that is not path-safe with its hash, since labels may come from data."""
    return (
        label
        if re.fullmatch(r"[A-Za-z0-9_-]{1,64}", label)
        else hashlib.sha256(label.encode()).hexdigest()
    )
