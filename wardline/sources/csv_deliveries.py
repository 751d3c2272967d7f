"""Parse and validate external CSV files, each with its own header, without silently dropping records.

Spark's CSV source exposes neither a record's field count nor its position in the file, and validation needs both.
"""

import csv
import io
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import INDEX_HEADERS, safe_name_of
from wardline.functions.numbers import all_of, any_of
from wardline.functions.parsing import (
    DECIMAL_PATTERN,
    parse_as,
    parse_date,
    parse_integer,
)
from wardline.functions.text import blank_to_null
from wardline.operators.frames import with_pushdown_barrier
from wardline.sources.inbox import (
    BLOCK_RECORDS,
    cell,
    decode_files,
    header_positions,
    intact,
    portion,
)
from wardline.sources.schemas import TABLE_SCHEMAS

CLAIMS = "claims/*.csv"
CLAIMS_HEADER_SUFFIX = " (EXT)"
MACHINE_EXPORTS = "dispensing/*.csv"
# Maps transaction log columns to their headers in a machine export.
EXPORT_HEADERS = {
    "transaction_id": "TransactionID",
    "machine_id": "Machine",
    "txn_day": "Day",
    "medication": "Medication",
    "txn_type": "Type",
    "amt_remaining": "AmtRemaining",
}


def parse_csv_blocks(files: DataFrame) -> DataFrame:
    """Parse files into blocks of ``records``, each with its file's ``header``. Skip empty lines and empty files."""
    blocks_df = decode_files(
        files,
        _decode_csv_file,
        "header array<string>, records_before bigint, records array<array<string>>",
    )
    # Repartition so a large file is not validated in a single task. Validation costs several times the shuffle.
    return intact(blocks_df).repartition("file_path", portion())


def extract_csv_records(
    blocks_df: DataFrame,
    headers: Mapping[str, str],
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row per record, with ``record_no``, the raw ``fields`` and a ``text`` struct of requested columns.

    ``headers`` maps each column name to its header after ``normalize`` is applied. A record is ``well_shaped`` if its
    field count matches the header. Otherwise every value in ``text`` is null. Empty or missing fields are also null.
    """
    header_names = F.transform("header", normalize) if normalize else F.col("header")
    records_df = (
        blocks_df.select("*", header_positions(header_names, headers.values()))
        .select("*", F.posexplode("records").alias("position", "fields"))
        .withColumn("well_shaped", F.size("fields") == F.size("header"))
    )
    text_cols = (
        F.when(F.col("well_shaped"), blank_to_null(cell("fields", i))).alias(name)
        for i, name in enumerate(headers)
    )
    record_no = (F.col("records_before") + F.col("position") + 1).alias("record_no")
    numbered_df = records_df.select(
        "*", record_no, with_pushdown_barrier([F.struct(*text_cols).alias("text")])
    )
    return numbered_df.drop(
        "block_no",
        "problem",
        "detail",
        "records",
        "records_before",
        "position",
        "positions",
    )


def parse_claim_records(
    blocks_df: DataFrame, header_suffix: str = CLAIMS_HEADER_SUFFIX
) -> DataFrame:
    """Parse claims into the ``rx_second`` schema, adding a ``status`` and keeping the raw ``header`` and ``fields``.

    The status is ``bad_shape`` if the field count is wrong (all values are null), ``bad_value`` if a number or date
    fails to parse (only that value is null), and ``ok`` otherwise.
    """
    schema = TABLE_SCHEMAS["rx_second"]

    def normalize_header(header: Column) -> Column:
        return F.translate(
            F.lower(F.regexp_replace(header, rf"\Q{header_suffix}\E\z", "")), " ", "_"
        )

    records_df = extract_csv_records(
        blocks_df, {name: name for name in schema}, normalize_header
    )
    typed_df = records_df.withColumns(
        {name: parse_as(F.col("text")[name], dtype) for name, dtype in schema.items()}
    )
    status = F.when(~F.col("well_shaped"), "bad_shape").when(
        any_of(map(_is_parse_failure, schema)), "bad_value"
    )
    return typed_df.select(
        "file_path",
        "record_no",
        status.otherwise("ok").alias("status"),
        *schema,
        "header",
        "fields",
    )


def parse_machine_export_records(blocks_df: DataFrame) -> DataFrame:
    """Parse machine exports into the transaction log schema, keeping the raw ``header`` and ``fields``.

    A record is ``accepted`` if it has a transaction ID, machine ID and date, and its balance is parseable or empty.
    """
    text = F.col("text")
    parsed_cols = {name: text[name] for name in EXPORT_HEADERS} | {
        "machine_id": parse_integer(text["machine_id"]),
        "txn_day": parse_date(text["txn_day"]),
        "amt_remaining": parse_integer(text["amt_remaining"], "int"),
    }
    has_keys = all_of(
        F.col(name).isNotNull() for name in ("transaction_id", "machine_id", "txn_day")
    )
    typed_df = extract_csv_records(blocks_df, EXPORT_HEADERS).withColumns(parsed_cols)
    return typed_df.withColumn(
        "accepted", has_keys & ~_is_parse_failure("amt_remaining")
    ).drop("text", "well_shaped")


def infer_schemas(blocks_df: DataFrame) -> DataFrame:
    """Return the sanitized name, non-null count and narrowest compatible type of each column in each file.

    Records with the wrong field count are ignored.
    """
    value = F.col("value")
    type_checks = {
        "bigint": parse_integer(value).isNotNull() & ~value.startswith("+"),
        "double": value.rlike(DECIMAL_PATTERN) | value.rlike(r"(?i)\Anan\z"),
        "date": parse_date(value).isNotNull(),
    }
    # Append a blank record to each block so that every column gets a row, even in a header-only file.
    padded_records = F.array_append(
        "records", F.array_repeat(F.lit(""), F.size("header"))
    )
    column_stats_df = (
        blocks_df.select(
            "file_path", "header", F.explode(padded_records).alias("fields")
        )
        .filter(F.size("fields") == F.size("header"))
        .select(
            "file_path", "header", F.posexplode("fields").alias("position", "value")
        )
        .withColumn("value", blank_to_null(value))
        .groupBy("file_path", "position", F.get("header", "position").alias("heading"))
        .agg(
            F.count(value).alias("value_count"),
            *(F.count_if(cond).alias(dtype) for dtype, cond in type_checks.items()),
        )
    )
    compatible_types = (
        F.when(F.col(dtype) == F.nullifzero("value_count"), dtype)
        for dtype in type_checks
    )
    return column_stats_df.select(
        "file_path",
        (F.col("position") + 1).alias("column_no"),
        safe_name_of(F.col("heading")).alias("column_name"),
        ((F.col("position") == 0) & F.col("heading").isin(*INDEX_HEADERS)).alias(
            "is_index"
        ),
        "value_count",
        F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
    )


def _is_parse_failure(name: str) -> Column:
    return F.col("text")[name].isNotNull() & F.col(name).isNull()


def _decode_csv_file(content: bytes) -> Iterator[dict]:
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    records = filter(
        None,
        csv.reader(
            io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
        ),
    )
    if (header := next(records, None)) is None:
        return
    record_offset = 0
    while True:
        block = list(islice(records, BLOCK_RECORDS))
        yield {"header": header, "records_before": record_offset, "records": block}
        if len(block) < BLOCK_RECORDS:
            return
        record_offset += BLOCK_RECORDS
