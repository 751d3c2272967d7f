"""Streams give the batch answer when rows arrive over several runs, repeat, and a batch is replayed."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    write_rows,
    write_tables,
)
from wardline.clinical.prescriptions import find_invalid_id_rows
from wardline.operators.frames import inline_table
from wardline.plans.prescriptions import read_feeds
from wardline.streaming import dispensing, dispensing_sql, opioids, opioids_sql, running
from wardline.streaming.running import RowHistory, SortedRowHistory

LOG = ["dispense_log"]
FEEDS = ["rx_first", "rx_second"]
STREAMS = [
    (dispensing.stream_daily_stockouts, LOG, dispensing_sql.STREAM_DAILY_STOCKOUTS),
    (dispensing.stream_current_stock, LOG, dispensing_sql.STREAM_CURRENT_STOCK),
    (opioids.stream_patient_opioid_load, FEEDS, opioids_sql.STREAM_PATIENT_OPIOID_LOAD),
    (opioids.stream_dual_opioid_alerts, FEEDS, opioids_sql.STREAM_DUAL_OPIOID_ALERTS),
]


@pytest.mark.parametrize(
    ("job", "tables", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_resumes_without_losing_or_doubling(
    spark, awkward_data, tmp_path, job, tables, sql
):
    data, output = tmp_path / "data", tmp_path / "out"

    def deliver(part: str, rows: slice):
        for table in tables:
            write_rows(
                data / f"{table}.parquet" / f"{part}.parquet",
                table,
                read_table_rows(awkward_data, table)[rows],
            )
        return job(spark, str(data), output=str(output))

    deliver("early", slice(200))
    # As if the job had stopped after writing its batch but before Spark recorded that.
    for record in output.glob("*checkpoint/commits/*"):
        record.unlink()
    assert_matches_sql(deliver("overlapping", slice(100, None)), sql, awkward_data)

    if job is opioids.stream_patient_opioid_load:
        rejected = find_invalid_id_rows(*read_feeds(spark, str(data)))
        assert (
            spark.read.parquet(str(output / "quarantine")).count()
            == rejected.count()
            > 0
        )


@pytest.mark.parametrize(
    ("job", "tables", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_takes_in_what_was_added_to_a_single_file(
    spark, awkward_data, tmp_path, job, tables, sql
):
    for rows in (slice(50, 150), slice(None)):
        data = write_tables(
            tmp_path,
            **{table: read_table_rows(awkward_data, table)[rows] for table in tables},
        )
        result = job(spark, data, batches=1, output=str(tmp_path / "out"))
    assert_matches_sql(result, sql, awkward_data)


def test_a_batch_reads_only_the_parts_that_it_touches(spark, tmp_path):
    history = RowHistory(str(tmp_path), ["key"], F.col("key") % 2)
    schema = "key int, value string"
    history.add(
        inline_table(spark, [(1, "a"), (2, "a"), (2, None), (4, "a")], schema), 0
    )
    (untouched,) = tmp_path.glob("history/part=1/*.parquet")
    untouched.write_text("deliberately unreadable")
    for _ in range(2):
        rows = history.add(
            inline_table(spark, [(2, None), (2, "b"), (2, "b")], schema), 1
        )
        assert_same_rows(rows, [(2, "a", False), (2, None, False), (2, "b", True)])


def test_a_thousand_patients_leave_most_of_a_sorted_history_unread(spark, tmp_path):
    history = SortedRowHistory(str(tmp_path), ["id"], rows_per_file=50)
    history.add(spark.range(80_000).withColumn("visit", F.lit(1)), 0)
    batch = spark.range(0, 80_000, 80).withColumn("visit", F.explode(F.lit([0, 1])))
    assert (
        len(history._recorded_near(batch).inputFiles())
        < len(list(tmp_path.glob("history/*/rows/*.parquet"))) / 2
    )
    assert_same_rows(
        history.add(batch, 1), batch.withColumn("is_new", F.col("visit") == 0)
    )


def test_merging_runs_and_replaying_batches_loses_no_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "RUNS_PER_MERGE", 2)
    history = SortedRowHistory(str(tmp_path), ["key"], rows_per_file=2)
    for batch_id in (0, 1, 1, 2):
        rows = history.add(
            inline_table(
                spark, [(None, batch_id), (batch_id, 0)], "key int, value int"
            ),
            batch_id,
        )
        earlier = [(None, value, False) for value in range(batch_id)]
        assert_same_rows(rows, [*earlier, (None, batch_id, True), (batch_id, 0, True)])
    assert len(history._runs(spark)) == 1
