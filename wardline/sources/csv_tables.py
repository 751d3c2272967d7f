"""Readers and writers for CSV and other delimited text tables."""

import logging
from collections.abc import Collection, Mapping, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.names import named, safe_name, safe_name_of
from wardline.functions.parsing import is_missing_marker, parse_as
from wardline.functions.text import get_matching_labels
from wardline.operators.frames import with_pushdown_barrier
from wardline.operators.joins import join_lookup
from wardline.operators.ordering import running_totals
from wardline.scratch import materialize, materialize_with_counts
from wardline.sources.csv_records import CsvDialect, RecordScan
from wardline.sources.schemas import HEADER_ALIASES, Schema, to_ddl
from wardline.sources.store import Store

logger = logging.getLogger(__name__)

# When set to a directory, bad records are quarantined there and the job continues without them.
QUARANTINE_SETTING = "spark.wardline.csv.quarantine"
# Sentinel default that fills a column with the record's global row index, with files ordered by path.
POSITION_COLUMN = "_position"
# Record statuses: valid, wrong field count, or a value that cannot be parsed as its declared type.
GOOD = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
LINEAGE_COLUMNS = ("file_path", "record_no", "first_line")

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is significant.
_BASE_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MULTILINE_CSV_OPTIONS = {**_BASE_CSV_OPTIONS, "multiLine": True}


def write_csv(df: DataFrame, path: str) -> None:
    """Write standard CSV files with a header and no index. Nulls and empty strings both become empty fields."""
    df.write.options(**_BASE_CSV_OPTIONS, header=True, emptyValue="", lineSep="\n").csv(
        path
    )


def read_written_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of ``write_csv``, failing on any record that does not match the schema.

    Each file was written by a single task, so it is small enough to read without splitting.
    """
    options = {
        **_MULTILINE_CSV_OPTIONS,
        "header": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    return spark.read.schema(to_ddl(schema)).options(**options).csv(path)


def read_headerless_csv(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read headerless CSV with the given column names. All columns are strings, which preserves leading zeros.

    As in ``read_csv``, files are read in parallel splits and records with the wrong field count are reported.
    """
    scan = RecordScan(spark, path)
    records = scan.records().select("*", *_layout(F.lit(list(names)), names))
    parsed = _typed(records, scan.dialect, dict.fromkeys(names, "string"))
    return (
        _materialize_and_validate(parsed, path)
        .filter(F.col("status") == GOOD)
        .select("values.*")
    )


def read_schemaless_csv(
    spark: SparkSession, path: str, keep_bad: bool = False
) -> DataFrame:
    """Read a CSV file, directory or glob as string columns, with header names normalized to snake case.

    Each file is parsed using its own header. The result has the union of all columns in order of first appearance,
    followed by partition columns from directories such as ``cohort=a``. Columns missing from a file are null. Blank
    or duplicate header names are disambiguated by position, as in ``c0`` and ``dose_3``. Empty files contribute no
    columns.

    As in ``read_csv``, files are read in parallel splits and records with the wrong field count are reported. With
    ``keep_bad``, each such record produces a row of nulls instead of raising an error.
    """
    scan = RecordScan(spark, path)
    headers = materialize(_normalize_headers(scan))
    header_columns = headers.select(
        "file_path", F.posexplode("header").alias("position", "name")
    )
    first_occurrences = header_columns.groupBy("name").agg(
        F.min(F.struct("file_path", "position")).alias("place")
    )
    if not (
        names := [
            column.name
            for column in sorted(first_occurrences.collect(), key=attrgetter("place"))
        ]
    ):
        return spark.range(0).drop("id")

    layouts = headers.select("file_path", *_layout(F.col("header"), names))
    parsed = _typed(
        join_lookup(scan.rows(), layouts, ["file_path"], "inner"),
        scan.dialect,
        dict.fromkeys(names, "string"),
    )
    records = _materialize_and_validate(parsed, path, is_error=not keep_bad).filter(
        (F.col("status") == GOOD) | keep_bad
    )
    partition_columns = _PartitionColumns(spark, path)
    partition_exprs = (
        value.alias(name)
        for name, value in partition_columns.values.items()
        if name not in names
    )
    return partition_columns.attach(records).select("values.*", *partition_exprs)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    defaults: Mapping[str, Column | str] | None = None,
    separator: str = ",",
    quoted: bool = True,
    lenient: bool = False,
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read a file, directory or glob of delimited text with headers into a declared schema.

    Columns are matched against each file's header, ignoring order, case and punctuation. Undeclared columns, such as
    a leading index, are dropped. A declared column missing from a file falls back to a partition value such as
    ``snapshot_no=2``, then to ``defaults``, and otherwise raises an error. ``overrides`` replace the parsed values.
    Both defaults and overrides may reference the record's ``file_path``.

    A record is bad if it has the wrong field count or a value that cannot be parsed as its type. Bad records are
    written out with their raw text and raise an error unless ``QUARANTINE_SETTING`` is set. With ``lenient``,
    unparseable values become null and malformed records are quarantined.

    Each file is read in parallel splits, parsed once, and materialized in scratch space.
    """
    scan = RecordScan(spark, path, CsvDialect(separator, quoted))
    partition_columns = _PartitionColumns(spark, path)
    defaults = {**(defaults or {}), **partition_columns.values}
    records = _materialize_and_validate(
        parse_typed_records(scan, schema, defaults, lenient), path, is_error=not lenient
    )
    if any(defaults.get(name) is POSITION_COLUMN for name in schema):
        records = _with_position(records, scan.pieces)

    def resolve_column(name: str) -> Column:
        default = (
            F.col(POSITION_COLUMN)
            if defaults.get(name) is POSITION_COLUMN
            else defaults.get(name, F.lit(None))
        )
        value = F.when(
            F.array_contains("absent", name), default.cast(schema[name])
        ).otherwise(F.col("values")[name])
        return value.alias(name)

    df = partition_columns.attach(records.filter(F.col("status") == GOOD)).select(
        "file_path", *map(resolve_column, schema)
    )
    return df.withColumns(dict(overrides or {})).select(*map(named, schema))


def parse_typed_records(
    scan: RecordScan,
    schema: Schema,
    optional: Collection[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Parse each data record into its ``LINEAGE_COLUMNS``, a ``status`` and a struct of typed ``values``.

    Bad records have null ``values``, an error message in ``problem`` and their raw text in ``record``. A declared
    column missing from a file raises an error unless it is in ``optional``, in which case it is listed in ``absent``.
    """
    records = join_lookup(
        scan.rows(),
        _resolve_header_layouts(scan, schema, optional),
        ["file_path"],
        "inner",
    )
    return _typed(records, scan.dialect, schema, lenient)


class _PartitionColumns:
    """Hive-style partition columns, such as ``year=2020``, discovered under a path without opening any files."""

    def __init__(self, spark: SparkSession, path: str):
        files = spark.read.format("binaryFile").load(path)
        names = files.drop("path", "modificationTime", "length", "content").columns
        self.values = {safe_name(name): F.col("folders")[name] for name in names}
        self._files = files.select(
            "_metadata.file_path", F.struct(*map(named, names)).alias("folders")
        )

    def attach(self, records: DataFrame) -> DataFrame:
        """Join in the partition values that the expressions in ``values`` reference."""
        # Materialize the file listing, or the planner estimates its size from the file contents.
        return (
            join_lookup(records, materialize(self._files), ["file_path"])
            if self.values
            else records
        )


def _typed(
    records: DataFrame, dialect: CsvDialect, schema: Schema, lenient: bool = False
) -> DataFrame:
    """Parse records as in ``parse_typed_records``, given their file's ``width``, ``positions`` and ``absent``."""
    tokenized = records.select(
        "*", with_pushdown_barrier([dialect.fields(F.col("text")).alias("fields")])
    )
    raw_values = {
        name: F.get("fields", F.col("positions")[i]) for i, name in enumerate(schema)
    }
    values = F.struct(
        *(
            parse_as(raw_values[name], data_type).alias(name)
            for name, data_type in schema.items()
        )
    )

    format_error = F.when(~F.col("is_closed"), "unclosed quote")
    format_error = format_error.when(
        F.size("fields") != F.col("width"), "wrong number of fields"
    )
    type_errors = (
        F.when(
            F.col("values")[name].isNull() & ~is_missing_marker(raw_value),
            f"{name} is no {schema[name]}",
        )
        for name, raw_value in raw_values.items()
        if not lenient
    )
    parsed = tokenized.select("*", with_pushdown_barrier([values.alias("values")]))
    validated = parsed.withColumn("problem", F.coalesce(format_error, *type_errors))
    is_valid = F.col("problem").isNull()
    return validated.select(
        *LINEAGE_COLUMNS,
        F.when(is_valid, GOOD)
        .when(format_error.isNull(), BAD_VALUE)
        .otherwise(BAD_SHAPE)
        .alias("status"),
        F.when(is_valid, F.col("values")).alias("values"),
        "absent",
        "problem",
        F.when(~is_valid, F.col("text")).alias("record"),
    )


def _resolve_header_layouts(
    scan: RecordScan, schema: Schema, optional: Collection[str]
) -> DataFrame:
    """Return each file's header ``width``, declared column ``positions`` and ``absent`` columns."""

    def normalize_name(header_name: Column) -> Column:
        return F.replace(safe_name_of(header_name), F.lit("_"))

    def find_position(name: str) -> Column:
        matches = (
            F.array_position("header", normalize_name(F.lit(alias)))
            for alias in (name, HEADER_ALIASES.get(name, name))
        )
        return (F.coalesce(*map(F.nullifzero, matches)) - 1).cast("int")

    layouts = (
        scan.headers()
        .withColumn(
            "header", F.transform(scan.dialect.fields(F.col("text")), normalize_name)
        )
        .select(
            "file_path",
            F.size("header").alias("width"),
            F.array(*map(find_position, schema)).alias("positions"),
        )
    )
    absent = get_matching_labels(
        {name: F.col("positions")[i].isNull() for i, name in enumerate(schema)}
    )
    missing_required = F.get(F.filter("absent", lambda name: ~name.isin(*optional)), 0)
    layouts, (invalid_file_count,) = materialize_with_counts(
        layouts.withColumn("absent", absent), missing_required.isNotNull()
    )
    if invalid_file_count:
        file, name = layouts.select("file_path", missing_required).dropna().first()
        raise ValueError(f"{file} has no column {name!r}")
    return layouts


def _normalize_headers(scan: RecordScan) -> DataFrame:
    """Return each file's ``header`` as sanitized column names, disambiguating blanks and duplicates."""

    def disambiguate(name: Column, position: Column) -> Column:
        suffixed = F.when(
            F.array_position("header", name) <= position,
            F.concat_ws("_", name, position),
        )
        return F.when(name == "", F.concat(F.lit("c"), position)).otherwise(
            suffixed.otherwise(name)
        )

    names = F.transform(scan.dialect.fields(F.col("text")), safe_name_of)
    headers = scan.headers().select("file_path", names.alias("header"))
    return headers.withColumn("header", F.transform("header", disambiguate))


def _layout(header: Column, names: Sequence[str]) -> list[Column]:
    """Build the same layout columns as ``_resolve_header_layouts``, but match header names exactly."""
    positions = F.array(
        *(
            (F.nullifzero(F.array_position(header, name)) - 1).cast("int")
            for name in names
        )
    )
    absent = F.array_except(F.lit(list(names)), header)
    return [
        F.size(header).alias("width"),
        positions.alias("positions"),
        absent.alias("absent"),
    ]


def _materialize_and_validate(
    records: DataFrame, path: str, is_error: bool = True
) -> DataFrame:
    """Materialize parsed records in scratch space and report any bad records."""
    is_bad = F.col("status") != GOOD
    records, (bad_count,) = materialize_with_counts(records, is_bad)
    if bad_count:
        _report_bad_records(
            records.filter(is_bad), f"{path} has {bad_count} bad records", is_error
        )
    return records


def _report_bad_records(bad_records: DataFrame, summary: str, is_error: bool) -> None:
    quarantine_dir = bad_records.sparkSession.conf.get(QUARANTINE_SETTING, None)
    with Store(bad_records.sparkSession, quarantine_dir).commit() as commit:
        example = commit.write(
            "bad_records", bad_records.select(*LINEAGE_COLUMNS, "problem", "record")
        ).first()
    message = f"{summary} ({example.problem}, for one); they are listed in {commit.path('bad_records')}"
    if is_error and not quarantine_dir:
        raise ValueError(
            f"{message}. Set {QUARANTINE_SETTING} to a folder to keep them there and go on without them"
        )
    logger.warning(message)


def _with_position(records: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMN``, a zero-based global row index that excludes headers."""
    file_counts = splits.groupBy("file_path").agg(
        F.greatest(F.sum("records") - 1, F.lit(0)).alias("records")
    )
    cumulative_counts = running_totals(
        materialize(file_counts), [], ["file_path"], {"so_far": F.col("records")}
    )
    position = F.col("so_far") - F.col("records") + F.col("record_no") - 1
    return join_lookup(records, cumulative_counts, ["file_path"]).withColumn(
        POSITION_COLUMN, position
    )
