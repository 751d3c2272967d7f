"""Jobs that ingest CSV files and validate input data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.inventory import deduplicate_transactions
from wardline.operators.frames import union_tagged
from wardline.operators.reconcile import key_report
from wardline.scratch import discarding_intermediates, materialize
from wardline.session import run_concurrently
from wardline.sources.csv_deliveries import (
    CLAIMS,
    EXPORT_HEADERS,
    MACHINE_EXPORTS,
    parse_claim_records,
    parse_csv_blocks,
    parse_machine_export_records,
    infer_schemas,
)
from wardline.sources.csv_records import CsvDialect, RecordScan
from wardline.sources.csv_tables import (
    GOOD,
    LINEAGE_COLUMNS,
    read_written_csv,
    parse_typed_records,
    write_csv,
)
from wardline.sources.inbox import FILE_LIST, file_problems, read_inbox, unseen_files
from wardline.sources.schemas import TABLE_SCHEMAS
from wardline.sources.store import Store
from wardline.sources.tables import read_raw_table, read_table
from wardline.sources.upserts import UpsertTable, keep_latest_by_key

# Expected join key for each input table.
TABLE_KEYS = {
    "height_weight": "patient_id",
    "contacts": "patient_id",
    "diagnoses": "patient_id",
    "study_cohort": "uid",
    "rx_first": "patient_id",
    "rx_second": "patient_id",
    "dispense_log": "transaction_id",
    "machines": "machine_id",
}

_CLAIM_RECORDS = {
    "file_path": "string",
    "status": "string",
    **TABLE_SCHEMAS["rx_second"],
}
# Lineage columns for a transaction, in order of precedence. All null for rows from the original log.
_PROVENANCE = {
    "received_at": "timestamp",
    "source_file": "string",
    "record_no": "bigint",
}
_MERGED_LOG = {
    name: TABLE_SCHEMAS["dispense_log"][name] for name in EXPORT_HEADERS
} | _PROVENANCE


@discarding_intermediates()
def claims_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = CLAIMS,
    output: str | None = None,
) -> DataFrame:
    """Ingest the second health system's new CSV files and return all records loaded so far with their status.

    Each run appends to ``prescriptions`` (valid records in the ``rx_second`` schema), ``quarantine`` (invalid records
    with their raw fields), ``problems`` (unreadable files) and ``files`` (processed files, which later runs skip).
    """
    store = Store(spark, output)
    new_files = unseen_files(
        read_inbox(spark, data_dir, pattern, folder), store.history("files", FILE_LIST)
    )
    if new_files is not None:
        blocks = parse_csv_blocks(new_files.drop("received_at"))
        is_valid = F.col("status") == "ok"
        with store.commit("load") as commit:
            raw_columns = {
                name: F.when(~is_valid, F.col(name)) for name in ("header", "fields")
            }
            records = commit.write(
                "records", parse_claim_records(blocks).withColumns(raw_columns)
            )
            commit.write_all(
                prescriptions=records.filter(is_valid).select(
                    *TABLE_SCHEMAS["rx_second"]
                ),
                quarantine=records.filter(~is_valid).drop(*TABLE_SCHEMAS["rx_second"]),
                problems=file_problems(blocks),
                files=new_files.select(*FILE_LIST),
            )
    return store.history("records", _CLAIM_RECORDS)


@discarding_intermediates()
def large_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    file: str,
    schema: Mapping[str, str] = TABLE_SCHEMAS["contacts"],
    separator: str = ",",
    output: str | None = None,
) -> DataFrame:
    """Load a CSV file of any size, supporting multiline quoted fields, and return every record with its status.

    The file is read in parallel. Records are numbered in file order and include their starting line number, so
    invalid records can be traced to the source. Writes ``rows`` (valid records) and ``quarantine`` (invalid records
    with their error and raw text).
    """
    records = materialize(
        parse_typed_records(RecordScan(spark, file, CsvDialect(separator)), schema)
    )
    is_valid = F.col("status") == GOOD
    metadata_columns = ("record_no", "first_line", "status")
    with Store(spark, output).commit() as commit:
        outputs = commit.write_all(
            rows=records.filter(is_valid).select(*metadata_columns, "values.*"),
            quarantine=records.filter(~is_valid).select(
                *LINEAGE_COLUMNS, "status", "problem", "record"
            ),
        )
    return outputs["rows"].unionByName(
        outputs["quarantine"].select(*metadata_columns), allowMissingColumns=True
    )


@discarding_intermediates()
def machine_csv_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = MACHINE_EXPORTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert new machine CSV exports, which may contain duplicates and corrections, into a stored copy of the log.

    An exported record replaces the entire logged transaction. Conflicts are resolved across runs by latest delivery
    time, then greatest file path, then highest record number. Rejected records are written to ``quarantine``.
    """
    merge_keys = ["transaction_id"]
    table = UpsertTable(
        Store(spark, output),
        _MERGED_LOG,
        merge_keys,
        keep_latest_by_key(merge_keys, list(_PROVENANCE)),
    )
    if not table.store.commits():
        base_log = deduplicate_transactions(
            read_table(spark, data_dir, "dispense_log"), *EXPORT_HEADERS
        )
        table.replace(
            base_log.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in _PROVENANCE.items()}
            )
        )

    new_files = unseen_files(
        read_inbox(spark, data_dir, pattern, folder), table.attached("files", FILE_LIST)
    )
    if new_files is not None:
        blocks = parse_csv_blocks(new_files)
        records = parse_machine_export_records(blocks)
        table.upsert(
            "exports",
            records.filter("accepted").withColumnRenamed("file_path", "source_file"),
            quarantine=records.filter(~F.col("accepted")).select(
                "file_path", "record_no", "header", "fields"
            ),
            problems=file_problems(blocks),
            files=new_files.select(*FILE_LIST),
        )
    return table.read().select(*EXPORT_HEADERS, "source_file")


@discarding_intermediates()
def csv_schema_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = "**.csv",
    output: str | None = None,
) -> DataFrame:
    """Infer the column names and types of each incoming CSV file to reveal schema drift.

    Writes ``columns`` (inferred schemas) and ``problems`` (unreadable files).
    """
    blocks = parse_csv_blocks(
        read_inbox(spark, data_dir, pattern, folder).drop("received_at")
    )
    with Store(spark, output).commit() as commit:
        return commit.write_all(
            columns=infer_schemas(blocks), problems=file_problems(blocks)
        )["columns"]


def key_uniqueness_check(
    spark: SparkSession, data_dir: str, *, keys: Mapping[str, str] = TABLE_KEYS
) -> DataFrame:
    """Report row count, column count and key uniqueness for each raw table."""

    def build_report(table_name: str) -> tuple[str, DataFrame]:
        return table_name, key_report(
            read_raw_table(spark, data_dir, table_name), keys[table_name]
        )

    return union_tagged(dict(run_concurrently(spark, build_report, keys)), "table_name")


def contacts_csv_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the contacts table as standard CSV, including multiline addresses, and read it back."""
    with Store(spark, output).commit() as commit:
        write_csv(read_table(spark, data_dir, "contacts"), commit.path("contacts"))
    return read_written_csv(spark, commit.path("contacts"), TABLE_SCHEMAS["contacts"])
