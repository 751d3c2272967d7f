"""Jobs that process a clinic's measurement and contact sheets."""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.bmi_cohorts import (
    AGE_CUTOFF,
    BMI_CUTOFF,
    COHORTS,
    CONTACT_LIST,
    HIGH_BMI_CUTOFF,
    DEFAULT_THRESHOLDS,
    CohortThresholds,
    explode_cohorts,
    diff_contact_lists,
    compute_list_corrections,
    get_contactable_members,
    select_snapshot,
    summarize_turnover,
    with_bmi,
)
from wardline.filesystem import StoragePath
from wardline.functions.names import safe_name, sanitize_headers
from wardline.operators.frames import (
    drop_index_column,
    inline_table,
    union_tagged,
    nans_to_nulls,
)
from wardline.operators.hash_trees import prune_matching_buckets
from wardline.operators.ordering import row_numbers, top_rows
from wardline.operators.reconcile import (
    diff_by_key,
    check_subsets,
    column_differences,
    row_differences,
)
from wardline.scratch import discarding_intermediates, materialize
from wardline.session import run_concurrently
from wardline.sources.csv_tables import read_csv
from wardline.sources.inbox import file_problems, read_inbox
from wardline.sources.schemas import to_ddl
from wardline.sources.store import Commit, Store, publish_to_catalog
from wardline.sources.tables import read_delivery, read_table
from wardline.sources.workbooks import WORKBOOKS, Sheets, parse_sheet_blocks

# Sheet names, schemas and column headers for the two sheets of a clinic workbook.
MEASUREMENT_SHEET = "HeightWeight"
CONTACT_SHEET = "Contact Info"
MEASUREMENT_COLUMNS = {
    "patient_id": "bigint",
    "age": "int",
    "height_cm": "double",
    "weight_kg": "double",
}
CONTACT_COLUMNS = {"patient_id": "bigint", "phone_no": "string", "address": "string"}
HEADINGS = {
    "patient_id": "ID",
    "age": "Age",
    "height_cm": "Height (cm)",
    "weight_kg": "Weight (kg)",
    "phone_no": "PhoneNo",
    "address": "Address",
}


def bmi_cohort_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    measurements: str | None = None,
    contacts: str | None = None,
    snapshot: int = 1,
    bmi_cutoff: float = BMI_CUTOFF,
    high_bmi_cutoff: float = HIGH_BMI_CUTOFF,
    age_cutoff: int = AGE_CUTOFF,
    table_name: str = "cohort_contacts",
    output: str | None = None,
) -> DataFrame:
    """List the phone numbers and addresses of patients in four overlapping BMI and age cohorts.

    ``measurements`` and ``contacts`` may specify other sources, such as catalog tables. Writes ``contacts``,
    partitioned by cohort and sorted by patient, and registers it in the catalog as ``table_name``.
    """
    cutoffs = CohortThresholds(bmi_cutoff, high_bmi_cutoff, age_cutoff)
    with Store(spark, output).commit() as commit:
        contact_lists = _write_contact_lists(
            commit,
            get_snapshot_members(
                spark, data_dir, snapshot, cutoffs, measurements, contacts
            ),
        )
    publish_to_catalog(contact_lists, table_name, commit.path("contacts"))
    return contact_lists


@discarding_intermediates()
def bmi_workbook_contact_pull(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = WORKBOOKS,
    measurement_sheet: str = MEASUREMENT_SHEET,
    contact_sheet: str = CONTACT_SHEET,
    headings: Mapping[str, str] = HEADINGS,
    extra_headings: Sequence[str] = (),
    bmi_cutoff: float = BMI_CUTOFF,
    high_bmi_cutoff: float = HIGH_BMI_CUTOFF,
    age_cutoff: int = AGE_CUTOFF,
    table_name: str = "workbook_cohort_contacts",
    output: str | None = None,
) -> DataFrame:
    """Build the four cohort contact lists from clinic workbooks, matching patients within each workbook.

    ``extra_headings`` lists additional contact sheet columns to keep, as strings with sanitized names. Writes
    ``contacts``, partitioned by cohort, and ``problems`` (unreadable workbooks and missing sheets), and registers
    ``contacts`` in the catalog as ``table_name``.
    """
    extra_columns = sanitize_headers(
        extra_headings, [*HEADINGS, "file_path", "sheet_row", "cohort", "cohorts"]
    )
    headings = {
        **HEADINGS,
        **headings,
        **dict(zip(extra_columns, extra_headings, strict=True)),
    }
    contact_columns = CONTACT_COLUMNS | dict.fromkeys(extra_columns, "string")
    sheet_names = (measurement_sheet, contact_sheet)
    cutoffs = CohortThresholds(bmi_cutoff, high_bmi_cutoff, age_cutoff)
    blocks = parse_sheet_blocks(
        read_inbox(spark, data_dir, pattern, folder), sheet_names
    )
    # Range partitioning needs a separate sampling pass, so materialize to avoid resolving the sheets twice.
    members = materialize(
        get_workbook_members(blocks, cutoffs, sheet_names, headings, contact_columns)
    )
    with Store(spark, output).commit() as commit:
        commit.write("problems", file_problems(blocks))
        contact_lists = _write_contact_lists(commit, members, scope=["file_path"])
    publish_to_catalog(contact_lists, table_name, commit.path("contacts"))
    return contact_lists


@discarding_intermediates()
def workbook_sheet_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    pattern: str = WORKBOOKS,
    sheet: str | None = MEASUREMENT_SHEET,
    schema: Mapping[str, str] = MEASUREMENT_COLUMNS,
    headings: Mapping[str, str] = HEADINGS,
    output: str | None = None,
) -> DataFrame:
    """Load one sheet of every workbook into a typed table, using the first sheet if ``sheet`` is empty.

    Writes ``rows`` and ``problems`` (unreadable workbooks and missing sheets).
    """
    blocks = parse_sheet_blocks(
        read_inbox(spark, data_dir, pattern, folder), [sheet] if sheet else []
    )
    with Store(spark, output).commit() as commit:
        return commit.write_all(
            rows=Sheets(blocks).rows(schema, headings), problems=file_problems(blocks)
        )["rows"]


def bmi_cohort_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    measurements: str | None = None,
    contacts: str | None = None,
    previous: int = 1,
    snapshot: int = 2,
    bmi_cutoff: float = BMI_CUTOFF,
    high_bmi_cutoff: float = HIGH_BMI_CUTOFF,
    age_cutoff: int = AGE_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored cohort lists from a new full snapshot, and count added and dropped members.

    The previous snapshot's lists are written first if they are not already stored. Writes the refreshed
    ``contacts``, and ``changes`` (the patients added, removed, updated or unchanged in each cohort).
    """
    store = Store(spark, output)
    cutoffs = CohortThresholds(bmi_cutoff, high_bmi_cutoff, age_cutoff)
    if not store.labelled(f"snapshot-{previous}"):
        with store.commit(f"snapshot-{previous}") as commit:
            _write_contact_lists(
                commit,
                get_snapshot_members(
                    spark, data_dir, previous, cutoffs, measurements, contacts
                ),
            )
    previous_lists = store.read(
        "contacts", store.labelled(f"snapshot-{previous}")[-1:], CONTACT_LIST
    )
    with store.commit(f"snapshot-{snapshot}") as commit:
        current_lists = _write_contact_lists(
            commit,
            get_snapshot_members(
                spark, data_dir, snapshot, cutoffs, measurements, contacts
            ),
        )
        return summarize_turnover(
            commit.write("changes", diff_contact_lists(previous_lists, current_lists))
        )


def bmi_cohort_check(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: Mapping[str, str],
    snapshot: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Validate delivered cohort lists against recomputed ones. ``deliveries`` maps names to paths.

    A delivery is one table with a ``cohort`` column, or a folder with a list per cohort such as ``Criteria_1.csv``.
    Columns may use their sheet headers. CSV cannot distinguish empty strings from nulls, so they are treated as equal.
    """
    delivered = {
        name: _read_raw_contact_lists(spark, path) for name, path in deliveries.items()
    }
    candidates = {
        name: None if df is None else df.replace("", None)
        for name, df in delivered.items()
    }
    return validate_contact_lists(
        build_contact_lists(spark, data_dir, snapshot).replace("", None),
        candidates,
        output,
    )


@discarding_intermediates()
def delivered_list_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str,
    snapshot: int = 2,
    output: str | None = None,
) -> DataFrame:
    """List the rows that must be added to or removed from delivered contact lists.

    ``folder`` has one CSV per cohort, such as ``Criteria_1.csv``, with the headers ID, PhoneNo and Address. Rows
    without an ID are dropped. Writes ``corrections``, and ``verdicts``, which marks each cohort's list as ``match``,
    ``differs``, ``missing`` or ``unreadable``. Missing and unreadable lists are treated as empty.
    """
    empty_df = inline_table(spark, [], to_ddl(CONTACT_COLUMNS))

    def read_cohort_list(cohort: str) -> tuple[DataFrame, str | None, str | None]:
        if not StoragePath(spark, _cohort_list_path(folder, cohort)).exists():
            return empty_df, "missing", None
        try:
            return (
                read_csv(spark, _cohort_list_path(folder, cohort), CONTACT_COLUMNS),
                None,
                None,
            )
        except (ValueError, csv.Error) as error:
            return empty_df, "unreadable", str(error)

    contact_lists, problems, details = zip(
        *run_concurrently(spark, read_cohort_list, COHORTS), strict=True
    )
    delivered = union_tagged(
        dict(zip(COHORTS, contact_lists, strict=True)), "cohort"
    ).dropna(subset="patient_id")
    expected = build_contact_lists(spark, data_dir, snapshot).replace("", None)
    read_status = inline_table(
        spark,
        zip(COHORTS, problems, details),
        "cohort string, problem string, detail string",
    )
    with Store(spark, output).commit() as commit:
        corrections = commit.write(
            "corrections", compute_list_corrections(delivered, expected)
        )
        counts = corrections.groupBy("cohort").agg(F.count("*").alias("corrections"))
        verdict = F.coalesce(
            "problem", F.when(F.col("corrections") > 0, "differs"), F.lit("match")
        ).alias("verdict")
        cohort_status = read_status.join(counts, "cohort", "left").fillna(0)
        commit.write(
            "verdicts", cohort_status.select("cohort", verdict, "corrections", "detail")
        )
    return corrections


def bmi_sorted_register(
    spark: SparkSession, data_dir: str, *, snapshot: int = 2
) -> DataFrame:
    """Return every patient's BMI with its row number in ascending order, nulls last."""
    patients = (
        _read_bmi_snapshot(spark, data_dir, snapshot)
        .select("patient_id", "age", "bmi")
        .distinct()
    )
    return row_numbers(
        patients, [], [F.isnull("bmi"), "bmi", "patient_id"], "sort_position"
    )


def highest_bmi_patients(
    spark: SparkSession, data_dir: str, *, snapshot: int = 2, count: int = 100
) -> DataFrame:
    """List the patients with the highest BMI, to prioritize outreach or spot data entry errors."""
    measurements = _read_bmi_snapshot(spark, data_dir, snapshot)
    # BMI has low cardinality, and only rows with one of the top values need to be shuffled for deduplication.
    cutoff = (
        measurements.select("bmi")
        .distinct()
        .orderBy(F.desc("bmi"))
        .limit(count)
        .agg(F.min("bmi"))
    )
    candidates = measurements.filter(F.col("bmi") >= cutoff.scalar()).distinct()
    top_patients = top_rows(candidates, [], [F.desc("bmi"), "patient_id"], count)
    return top_patients.select(
        "patient_id", "rank_no", "bmi", "age", "height_cm", "weight_kg"
    )


def snapshot_reconcile_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    old: int = 1,
    new: int = 2,
    few_changes: bool = False,
) -> DataFrame:
    """Compare two snapshots of the measurement sheet and list the column-level changes for each patient.

    With ``few_changes``, a hash tree first prunes unchanged patients to avoid shuffling their rows.
    """
    sheet = nans_to_nulls(read_table(spark, data_dir, "height_weight"))
    key_columns = ["patient_id"]
    # A patient's rows within a snapshot are exact duplicates. Deduplicating by key lets the join reuse that shuffle.
    old_df, new_df = (
        df.dropDuplicates(key_columns)
        for df in _prepare_snapshots_for_diff(sheet, old, new, few_changes)
    )
    return diff_by_key(old_df, new_df, key_columns)


def contact_snapshots_equal(
    spark: SparkSession,
    data_dir: str,
    *,
    old: int = 1,
    new: int = 2,
    few_changes: bool = False,
) -> DataFrame:
    """List the rows whose occurrence counts differ between two snapshots of the contact sheet.

    With ``few_changes``, a hash tree first prunes unchanged patients to avoid shuffling their rows.
    """
    return row_differences(
        *_prepare_snapshots_for_diff(
            read_table(spark, data_dir, "contacts"), old, new, few_changes
        )
    )


def build_contact_lists(
    spark: SparkSession,
    data_dir: str,
    snapshot: int,
    cutoffs: CohortThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the cohort contact lists for one snapshot of the loaded sheets."""
    return explode_cohorts(get_snapshot_members(spark, data_dir, snapshot, cutoffs))


def get_snapshot_members(
    spark: SparkSession,
    data_dir: str,
    snapshot: int,
    cutoffs: CohortThresholds = DEFAULT_THRESHOLDS,
    measurements: str | None = None,
    contacts: str | None = None,
) -> DataFrame:
    """Return the contactable cohort members in one snapshot of the two sheets, optionally read from other sources."""
    sources = {"height_weight": measurements, "contacts": contacts}
    sheets = (
        select_snapshot(read_table(spark, data_dir, name, source), snapshot)
        for name, source in sources.items()
    )
    return get_contactable_members(*sheets, cutoffs)


def get_workbook_members(
    blocks: DataFrame,
    cutoffs: CohortThresholds,
    sheet_names: Sequence[str] = (MEASUREMENT_SHEET, CONTACT_SHEET),
    headings: Mapping[str, str] = HEADINGS,
    contact_columns: Mapping[str, str] = CONTACT_COLUMNS,
) -> DataFrame:
    """Return each workbook's contactable cohort members and ``file_path``, given ``parse_sheet_blocks`` output."""
    measurement_sheet, contact_sheet = sheet_names
    workbooks = Sheets(blocks)
    measurements = workbooks.rows(
        {**MEASUREMENT_COLUMNS, "age": "double"}, headings, measurement_sheet
    )
    contacts = workbooks.rows(contact_columns, headings, contact_sheet).drop(
        "sheet_row"
    )
    return get_contactable_members(measurements, contacts, cutoffs, scope=["file_path"])


def validate_contact_lists(
    expected: DataFrame,
    candidates: Mapping[str, DataFrame | None],
    output: str | None = None,
) -> DataFrame:
    """Return a validation result per candidate and cohort.

    Writes ``verdicts``, partitioned by candidate, and ``column_differences``.
    """
    with Store(expected.sparkSession, output).commit() as commit:
        commit.write("column_differences", column_differences(expected, candidates))
        return commit.write(
            "verdicts",
            check_subsets(expected, candidates, "cohort", COHORTS),
            ["candidate"],
        )


def _read_bmi_snapshot(spark: SparkSession, data_dir: str, snapshot: int) -> DataFrame:
    return with_bmi(
        select_snapshot(read_table(spark, data_dir, "height_weight"), snapshot)
    )


def _prepare_snapshots_for_diff(
    sheet: DataFrame, old: int, new: int, few_changes: bool
) -> list[DataFrame]:
    snapshots = [select_snapshot(sheet, old), select_snapshot(sheet, new)]
    return (
        prune_matching_buckets(*snapshots, ["patient_id"]) if few_changes else snapshots
    )


def _write_contact_lists(
    commit: Commit, members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Write the sorted contact lists, partitioned by cohort.

    Rows are range-partitioned before cohorts are exploded, so each is shuffled only once. The range key includes
    the contact details, so that a patient with many contact rows can be split across tasks.
    """
    partitioned_members = members.repartitionByRange(*CONTACT_COLUMNS)
    contact_lists = explode_cohorts(partitioned_members, scope).sortWithinPartitions(
        *CONTACT_LIST
    )
    return commit.write("contacts", contact_lists, partition_by=["cohort"])


def _cohort_list_path(folder: str, cohort: str) -> str:
    return f"{folder}/{cohort}.csv"


def _read_raw_contact_lists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a delivery without enforcing a schema, so that validation can report column mismatches."""
    contact_lists = {
        cohort: read_delivery(spark, _cohort_list_path(path, cohort))
        for cohort in COHORTS
    }
    available_lists = {
        cohort: drop_index_column(df)
        for cohort, df in contact_lists.items()
        if df is not None
    }
    delivered = (
        union_tagged(available_lists, "cohort", allow_missing_columns=True)
        if available_lists
        else read_delivery(spark, path)
    )
    column_mapping = {safe_name(heading): name for name, heading in HEADINGS.items()}
    return None if delivered is None else delivered.withColumnsRenamed(column_mapping)
