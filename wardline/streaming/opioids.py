"""Streaming opioid monitoring over the two prescription feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardline.clinical.enrollment import link_patients
from wardline.clinical.exposure import (
    ALERT_WINDOW_DAYS,
    find_dual_opioid_alerts,
    get_opioid_visits,
)
from wardline.clinical.prescriptions import (
    union_feeds,
    standardize_unioned,
    find_invalid_id_rows,
)
from wardline.functions.drugs import HIGH_DOSE_MME
from wardline.scratch import new_scratch_path
from wardline.sources.store import Store
from wardline.streaming.running import (
    BATCHES,
    SortedRowHistory,
    TotalsTable,
    build_foreach_batch_writer,
    run_available_now,
    stream_table,
)

_LOADS = {
    "patient_id": "bigint",
    "prescriptions": "bigint",
    "dual": "boolean",
    "mme_total": "double",
    "high_dose": "boolean",
}
_ALERTS = {
    "patient_id": "bigint",
    "first_date": "date",
    "first_drug": "string",
    "second_date": "date",
    "second_drug": "string",
    "same_drug": "boolean",
}


def stream_patient_opioid_load(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = HIGH_DOSE_MME,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Update each patient's total MME and high-dose flag as both feeds stream in.

    Rows without a valid ID are appended to ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    feeds = _stream_feeds(spark, data_dir, output, batches)
    run_available_now(
        build_patient_loads_writer(*feeds, output, threshold),
        build_quarantine_writer(*feeds, output),
    )
    return get_patient_loads_table(spark, output).read()


def stream_dual_opioid_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = ALERT_WINDOW_DAYS,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert when both health systems prescribe a patient an opioid within ``window_days`` of each other."""
    output = output or new_scratch_path(spark)
    run_available_now(
        build_alerts_writer(
            *_stream_feeds(spark, data_dir, output, batches), output, window_days
        )
    )
    return Store(spark, f"{output}/table").history("alerts", _ALERTS)


def get_patient_loads_table(spark: SparkSession, output: str) -> TotalsTable:
    """Return the table of opioid load per patient."""
    return TotalsTable(spark, output, _LOADS, ["patient_id"])


def build_patient_loads_writer(
    first: DataFrame, second: DataFrame, output: str, threshold: float = HIGH_DOSE_MME
) -> DataStreamWriter:
    """Build a writer that upserts totals for the patients in each batch, deduplicating rows across batches."""
    flags = {
        "dual": F.col("enrollment") == "dual",
        "high_dose": F.col("mme_total") >= threshold,
    }
    loads_table = get_patient_loads_table(first.sparkSession, output)
    history = SortedRowHistory(output, ["patient_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        patients = link_patients(standardize_unioned(history.add(batch_df, batch_id)))
        loads_table.update(patients.withColumns(flags).select(*_LOADS), batch_id)

    return build_foreach_batch_writer(
        union_feeds(first, second).dropna(subset="patient_id"), output, process_batch
    )


def build_quarantine_writer(
    first: DataFrame, second: DataFrame, output: str
) -> DataStreamWriter:
    """Build a writer that appends rows without a valid ID to ``quarantine`` using Spark's exactly-once file sink."""
    sink_options = {
        "path": f"{output}/quarantine",
        "checkpointLocation": f"{output}/quarantine_checkpoint",
    }
    return (
        find_invalid_id_rows(first, second)
        .writeStream.format("parquet")
        .options(**sink_options)
    )


def build_alerts_writer(
    first: DataFrame,
    second: DataFrame,
    output: str,
    window_days: int = ALERT_WINDOW_DAYS,
) -> DataStreamWriter:
    """Build a writer that appends each alert to ``alerts`` as soon as both matching rows have arrived."""
    store = Store(first.sparkSession, f"{output}/table")
    history = SortedRowHistory(output, ["patient_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.labelled(f"batch-{batch_id}"):
            with store.commit(f"batch-{batch_id}") as commit:
                commit.write(
                    "alerts",
                    find_dual_opioid_alerts(
                        history.add(batch_df, batch_id), window_days
                    ),
                )

    return build_foreach_batch_writer(
        get_opioid_visits(union_feeds(first, second)), output, process_batch
    )


def _stream_feeds(
    spark: SparkSession, data_dir: str, output: str, batches: int
) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, name, output, batches)
        for name in ("rx_first", "rx_second")
    ]
