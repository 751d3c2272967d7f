"""Path resolution and readers for the declared input tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.filesystem import StoragePath
from wardline.functions.names import named
from wardline.operators.frames import normalize_names, with_inferred_types
from wardline.operators.joins import join_lookup
from wardline.sources.csv_tables import POSITION_COLUMN, read_csv, read_schemaless_csv
from wardline.sources.replicas import apply_repairs
from wardline.sources.schemas import (
    OPTIONAL_COLUMNS,
    POSITION_COLUMNS,
    TABLE_SCHEMAS,
    Schema,
    to_ddl,
)

CATALOG_PREFIX = "table:"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's file or directory path in ``data_dir``, preferring ``<name>.parquet`` to ``<name>.csv``."""
    parquet, csv = (
        f"{str(data_dir).rstrip('/')}/{name}.{extension}"
        for extension in ("parquet", "csv")
    )
    return (
        csv
        if not StoragePath(spark, parquet).exists() and StoragePath(spark, csv).exists()
        else parquet
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    source: str | None = None,
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read an input table with exactly its declared schema.

    The table is read from ``data_dir`` unless ``source`` points to Parquet files, ``.csv`` files or a directory of
    them, or a catalog table such as ``table:clinic.contacts``. ``overrides`` applies to CSV only and replaces columns
    with expressions that may reference ``file_path``.
    """
    schema = TABLE_SCHEMAS[name]
    source = source or resolve_table_path(spark, data_dir, name)
    if overrides and (source.startswith(CATALOG_PREFIX) or not _is_csv(spark, source)):
        raise ValueError(
            f"only CSV files can have their {', '.join(overrides)} replaced, and {source} is none"
        )
    if source.startswith(CATALOG_PREFIX):
        return read_source(spark, source, schema)
    if _is_csv(spark, source):
        defaults = dict.fromkeys(POSITION_COLUMNS, POSITION_COLUMN)
        defaults |= dict.fromkeys(OPTIONAL_COLUMNS.get(name, ()), F.lit(None))
        df = read_csv(spark, source, schema, defaults, overrides=overrides)
        return _with_first_line_no(df) if name == "dispense_log" else df
    return apply_repairs(spark.read.schema(to_ddl(schema)).parquet(source), source)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table including undeclared columns. CSV is untyped, so it is read with the declared schema."""
    path = resolve_table_path(spark, data_dir, name)
    return (
        read_table(spark, data_dir, name)
        if _is_csv(spark, path)
        else spark.read.parquet(path)
    )


def read_source(
    spark: SparkSession, source: str, schema: Schema | None = None
) -> DataFrame:
    """Read any Parquet, CSV or catalog table, selecting and casting the columns of ``schema`` if given.

    Without a schema, CSV header names are normalized to snake case and types are inferred from all values.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    elif not _is_csv(spark, source):
        df = apply_repairs(spark.read.parquet(source), source)
    elif schema:
        df = read_csv(spark, source, schema)
    else:
        df = with_inferred_types(read_schemaless_csv(spark, source))
    return (
        df.select(
            *(named(column).cast(data_type) for column, data_type in schema.items())
        )
        if schema
        else df
    )


def read_delivery(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a third-party Parquet or CSV delivery with snake case column names, or return ``None`` if it is missing.

    Deliveries are read for validation, so data quality issues do not raise. A CSV record with the wrong field count
    becomes a row of nulls, and empty files are treated as missing.
    """
    if not StoragePath(spark, path).matches_anything():
        return None
    df = (
        read_schemaless_csv(spark, path, keep_bad=True)
        if _is_csv(spark, path)
        else spark.read.parquet(path)
    )
    return normalize_names(df) if df.columns else None


def _with_first_line_no(dispense_log: DataFrame) -> DataFrame:
    """Give re-sent transactions their original ``line_no``, so they are exact duplicates as in other sources."""
    first_lines = (
        dispense_log.dropna(subset="transaction_id")
        .groupBy("machine_id", "transaction_id")
        .agg(F.min("line_no"))
    )
    joined = join_lookup(dispense_log, first_lines, ["machine_id", "transaction_id"])
    return joined.withColumn("line_no", F.coalesce("min(line_no)", "line_no")).select(
        *dispense_log.columns
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Detect CSV by the path's extension, or by the files under it if it is neither ``.csv`` nor ``.parquet``."""
    if path.lower().endswith((".csv", ".parquet")):
        return path.lower().endswith(".csv")
    return any(
        StoragePath(spark, f"{path}/{pattern}").matches_anything()
        for pattern in ("*.csv", "*=*/*.csv")
    )
