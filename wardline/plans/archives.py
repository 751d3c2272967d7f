"""Jobs that process quarterly adverse-event report archives, read from the inbox table or from a ``folder``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.adverse_events import (
    FISCAL_YEAR,
    INGREDIENT,
    contains_ingredient,
)
from wardline.functions.dates import get_fiscal_year_periods
from wardline.scratch import discarding_intermediates
from wardline.sources.archives import (
    ARCHIVES,
    drug_lines,
    drug_table_blocks,
    header_differences,
    list_members,
    report_period,
)
from wardline.sources.csv_tables import write_csv
from wardline.sources.inbox import (
    FILE_LIST,
    file_problems,
    portion,
    read_inbox,
    unseen_files,
)
from wardline.sources.schemas import TABLE_SCHEMAS
from wardline.sources.store import Store

LOAD_RECORD = {
    "file_path": "string",
    "report_period": "string",
    "status": "string",
    "drug_tables": "int",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
    "cases": "bigint",
}
_STORED_LINES = {
    **TABLE_SCHEMAS["drug_reports"],
    **dict.fromkeys(
        ("file_path", "member", "line", "problem", "detail", "outcome"), "string"
    ),
}


def archive_member_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = ARCHIVES,
) -> DataFrame:
    """List the members of the delivered archives, and flag those that contain drug tables."""
    return list_members(read_inbox(spark, data_dir, pattern, folder))


def archive_header_check(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = ARCHIVES,
) -> DataFrame:
    """Find drug tables whose column names or order differ from the declared schema, before quarters are unioned."""
    return header_differences(
        drug_table_blocks(read_inbox(spark, data_dir, pattern, folder), mentioning=None)
    )


def adverse_event_archive_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = ARCHIVES,
    ingredient: str = INGREDIENT,
    fiscal_year: int = FISCAL_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Extract the drug lines that mention an ingredient directly from a fiscal year's archives.

    Only that year's archives are opened, once each. Writes ``extract`` as CSV, ``header_differences``, and
    ``problems`` (archives that are unreadable or have no drug table).
    """
    in_fiscal_year = report_period().isin(get_fiscal_year_periods(fiscal_year))
    extract, blocks = extract_from_archives(
        read_inbox(spark, data_dir, pattern, folder).filter(in_fiscal_year), ingredient
    )
    with Store(spark, output).commit() as commit:
        write_csv(extract, commit.path("extract"))
        commit.write_all(
            header_differences=header_differences(blocks),
            problems=file_problems(blocks),
        )
    return extract


@discarding_intermediates()
def adverse_event_archive_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = ARCHIVES,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load new archives into a table partitioned by quarter, and return the load audit.

    Lines and audit rows are committed together, so an interrupted run neither loses nor duplicates rows. Read the
    result with ``read_loaded_lines`` and quarantined lines with ``read_rejected_lines``, or pass ``output`` to another
    job as ``loaded``. Each load also appends to ``header_differences``.
    """
    store = Store(spark, output)
    new_archives = unseen_files(
        read_inbox(spark, data_dir, pattern, folder),
        store.history("archives", FILE_LIST),
    )
    if new_archives is not None:
        blocks = drug_table_blocks(new_archives)
        with store.commit("load") as commit:
            load_rows = commit.write(
                "lines",
                _classify_load_rows(blocks),
                partition_by=["outcome", "report_period"],
            )
            commit.write_all(
                archives=_build_load_audit(load_rows),
                header_differences=header_differences(blocks),
            )
    return store.history("archives", LOAD_RECORD)


def extract_from_archives(
    archives: DataFrame, ingredient: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted lines that mention an ingredient, and the materialized blocks with headers and errors."""
    blocks = drug_table_blocks(archives, mentioning=ingredient)
    return (
        drug_lines(blocks)
        .filter(contains_ingredient(ingredient))
        .select(*TABLE_SCHEMAS["drug_reports"]),
        blocks,
    )


def read_loaded_lines(store: Store) -> DataFrame:
    """Read all loaded drug lines, with the ``drug_reports`` schema plus the source archive's ``file_path``."""
    lines = store.history("lines", _STORED_LINES).filter(F.col("outcome") == "loaded")
    return lines.select(*TABLE_SCHEMAS["drug_reports"], "file_path")


def read_rejected_lines(store: Store) -> DataFrame:
    """The lines with a wrong number of fields, as they stood in their archive and member."""
    lines = store.history("lines", _STORED_LINES).filter(F.col("outcome") == "rejected")
    return lines.select(
        report_period().alias("report_period"), "file_path", "member", "line"
    )


def _classify_load_rows(blocks: DataFrame) -> DataFrame:
    """Classify all rows of a load in one DataFrame, so that they can be written in a single pass.

    ``outcome`` is ``loaded`` or ``rejected`` for a data line, and ``noted`` for the marker row added for each drug
    table and each archive with an error. Only loaded lines have enough volume to partition by quarter.
    """
    null_marker = F.lit(None).cast("string")
    lines_with_marker = (
        F.when(F.col("problem").isNotNull(), F.array(null_marker))
        .when(F.col("opens_table"), F.array_append("lines", null_marker))
        .otherwise(F.col("lines"))
    )
    # Rebalance to split large archives across tasks and coalesce a quarter's small archives into well-sized files.
    rebalanced = blocks.withColumn("portion", portion()).hint(
        "rebalance", "report_period", "portion"
    )
    lines = drug_lines(rebalanced.withColumn("lines", lines_with_marker))
    outcome = (
        F.when(F.col("line").isNull(), "noted")
        .when(F.col("accepted"), "loaded")
        .otherwise("rejected")
    )
    output_columns = {
        "outcome": outcome,
        "line": F.when(~F.col("accepted"), F.col("line")),
        "report_period": F.when(F.col("accepted"), F.col("report_period")),
    }
    return lines.withColumns(output_columns).select(*_STORED_LINES)


def _build_load_audit(load_rows: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    counts_per_case = load_rows.groupBy("file_path", "problem", "caseid").agg(
        F.count_if((outcome == "noted") & F.col("member").isNotNull()).alias("tables"),
        F.count_if(outcome == "loaded").alias("loaded"),
        F.count_if(outcome == "rejected").alias("rejected"),
    )
    status = F.coalesce("problem", F.lit("loaded")).alias("status")
    return counts_per_case.groupBy(
        "file_path", report_period().alias("report_period"), status
    ).agg(
        F.sum("tables").cast("int").alias("drug_tables"),
        F.sum("loaded").alias("rows_loaded"),
        F.sum("rejected").alias("rows_rejected"),
        F.count("caseid").alias("cases"),
    )
