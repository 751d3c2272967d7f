"""Jobs that incrementally update stored contact lists and reconstruct them as of any run."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.bmi_cohorts import (
    AGE_CUTOFF,
    BMI_CUTOFF,
    CONTACT_LIST,
    HIGH_BMI_CUTOFF,
    CohortThresholds,
    explode_cohorts,
)
from wardline.clinical.list_history import (
    EVENT_SCHEMA,
    compute_change_events,
    get_lists_as_of_run,
    build_validity_intervals,
)
from wardline.filesystem import StoragePath
from wardline.plans.bmi import (
    CONTACT_SHEET,
    MEASUREMENT_SHEET,
    get_snapshot_members,
    get_workbook_members,
)
from wardline.scratch import discarding_intermediates, materialize_with_counts
from wardline.sources.inbox import file_problems, read_folder
from wardline.sources.store import Commit, Store
from wardline.sources.workbooks import parse_sheet_blocks

# Default runs: the first snapshot, the second, and the second again with different cutoffs.
RUNS = (
    {"snapshot": 1},
    {"snapshot": 2},
    {"snapshot": 2, "bmi_cutoff": 27.5, "high_bmi_cutoff": 40.0, "age_cutoff": 65},
)


@discarding_intermediates()
def bmi_cohort_update(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str,
    snapshot: int = 1,
    measurements: str | None = None,
    contacts: str | None = None,
    workbooks: str | None = None,
    bmi_cutoff: float = BMI_CUTOFF,
    high_bmi_cutoff: float = HIGH_BMI_CUTOFF,
    age_cutoff: int = AGE_CUTOFF,
) -> DataFrame:
    """Update the stored contact lists from one full delivery, and return the added and removed entries.

    The delivery is a snapshot of the two sheets or a folder of ``workbooks``. A corrupt workbook raises an error, since
    its patients would otherwise appear as removed. Rerunning with the latest run's delivery and cutoffs is a no-op.
    """
    event_store = Store(spark, store)
    cutoffs = CohortThresholds(bmi_cutoff, high_bmi_cutoff, age_cutoff)
    if workbooks:
        members = _read_workbook_members(spark, workbooks, cutoffs)
        delivery = [workbooks]
    else:
        members = get_snapshot_members(
            spark, data_dir, snapshot, cutoffs, measurements, contacts
        )
        delivery = [measurements or str(data_dir), contacts or str(data_dir), snapshot]

    prior_commits = event_store.commits()
    settings = {"delivery": delivery, **asdict(cutoffs)}
    events = compute_change_events(
        event_store.history("events", EVENT_SCHEMA),
        explode_cohorts(members),
        len(prior_commits) + 1,
    )
    events, (event_count,) = materialize_with_counts(events, F.lit(True))
    if (
        event_count
        or not prior_commits
        or json.loads(_settings_file(spark, prior_commits[-1]).read_text()) != settings
    ):
        with event_store.commit() as commit:
            commit.write("events", events)
            _settings_file(spark, commit).write_text(json.dumps(settings))
    return event_store.latest("events", EVENT_SCHEMA)


def bmi_cohort_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str,
    run: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the four contact lists as of a stored run, by default the latest.

    Writes ``contacts``, partitioned by cohort and sorted by patient.
    """
    event_store = Store(spark, store)
    latest_run = event_store.newest().number
    if run is not None and not 1 <= run <= latest_run:
        raise ValueError(f"{store} holds the runs 1 to {latest_run}, and no run {run}")
    contact_lists = get_lists_as_of_run(
        event_store.history("events", EVENT_SCHEMA), run or latest_run
    )
    with Store(spark, output).commit() as commit:
        return commit.write(
            "contacts", contact_lists.orderBy(*CONTACT_LIST), partition_by=["cohort"]
        )


def bmi_cohort_history(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    runs: Sequence[Mapping[str, object]] = RUNS,
) -> DataFrame:
    """Apply a sequence of runs to the stored contact lists, and return each entry's validity intervals by run number.

    Each item in ``runs`` holds options for ``bmi_cohort_update``. If the store already has N runs, the first N items
    are skipped, so an interrupted job resumes. An empty list only reads the history.
    """
    event_store = Store(spark, store)
    for options in runs[len(event_store.commits()) :]:
        bmi_cohort_update(spark, data_dir, store=event_store.path, **options)
    return build_validity_intervals(
        event_store.history("events", EVENT_SCHEMA), event_store.newest().number
    )


def _read_workbook_members(
    spark: SparkSession, folder: str, cutoffs: CohortThresholds
) -> DataFrame:
    blocks = parse_sheet_blocks(
        read_folder(spark, folder, "**.xlsx"), [MEASUREMENT_SHEET, CONTACT_SHEET]
    )
    if blocks.isEmpty():
        raise ValueError(f"{folder} holds no filled workbook")
    if file_error := file_problems(blocks).first():
        raise ValueError(
            f"{file_error.file_path} cannot be used: {file_error.problem}, {file_error.detail}"
        )
    return get_workbook_members(blocks, cutoffs)


def _settings_file(spark: SparkSession, run: Commit) -> StoragePath:
    return StoragePath(spark, run.path("settings.json"))
