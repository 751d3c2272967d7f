"""Tests that bucketed patient tables join without a shuffle across Spark sessions. All patient data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, settings, write_tables
from wardline.plans.patients import study_comorbidity_outcomes
from wardline.sources.buckets import BucketedTable, join_bucketed_parts, write_buckets

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
ALL_ENDORSED = {f"ptsd_q{item}_6mo": 2 for item in range(1, 21)}


def write_test_tables(folder, other_code):
    rows = [
        (1, "309.81", 18),
        (1, other_code, 5),
        (1, other_code, None),
        (2, "F43.10", 40),
        (2, other_code, 40),
    ]
    rows += [
        (3, "F43.11", 30),
        (3, "", 30),
        (3, None, 30),
        (4, "F43.12", 17),
        (4, other_code, 20),
        (5, "309.81", 50),
    ]
    study_rows = [
        {"patient_id": 1},
        {"patient_id": 1} | ALL_ENDORSED,
        {"patient_id": 2, "phq_q9_6mo": 1.0},
    ]
    study_rows += [
        {"patient_id": patient_id} | ALL_ENDORSED for patient_id in (3, 4, None)
    ]
    diagnoses = [
        {"patient_id": patient_id, "icd_code": code, "age": age}
        for patient_id, code, age in rows
    ]
    return write_tables(folder, diagnoses=diagnoses, study_cohort=study_rows)


def test_rerun_overwrites_tables_and_new_session_reads_from_store(spark, tmp_path):
    options = {"store": str(tmp_path / "it's a store"), "table_prefix": "kept_"}
    for code in ("J45", "E11"):
        expected = [("ptsd", code, 2, 1, 1, 1, 0.5), ("srb", code, 2, 1, 1, 0, None)]
        assert_same_rows(
            study_comorbidity_outcomes(
                spark, write_test_tables(tmp_path / code, code), **options
            ),
            expected,
        )

    # Drop the tables to simulate a new session without a metastore, which starts with an empty catalog.
    for name in ("kept_diagnoses", "kept_study"):
        spark.sql(f"DROP TABLE {name}")
    new_session = spark.newSession()
    assert_same_rows(
        study_comorbidity_outcomes(new_session, "unused", reload=False, **options),
        expected,
    )
    with settings(new_session, NO_BROADCAST):
        joined_df = new_session.table("kept_diagnoses").join(
            new_session.table("kept_study"), "patient_id"
        )
        joined_df = joined_df.groupBy("patient_id").count()
        assert_same_rows(joined_df, [(1, 6), (2, 2), (3, 3), (4, 2)])
        assert "Exchange" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("buckets", [4, 7])
def test_skewed_keys_are_written_and_aggregated_in_parallel(spark, tmp_path, buckets):
    key = F.when(F.col("id") % 3 == 0, F.col("id") % 50).when(F.col("id") % 3 == 1, 7)
    tables = {
        "events": spark.range(3000).withColumn("key", key),
        "keys": spark.range(50).toDF("key"),
    }
    for name, df in tables.items():
        write_buckets(df, f"{tmp_path}/{name}", "key", buckets, min_heavy_rows=100)
    events, keys = (BucketedTable(spark, f"{tmp_path}/{name}") for name in tables)
    num_regular_files, num_skewed_files = (
        len(list(tmp_path.glob(f"events/*={is_skewed}/*.parquet")))
        for is_skewed in (0, 1)
    )
    assert num_regular_files == buckets <= num_skewed_files
    assert_same_rows(events.attach("bucketed_events"), tables["events"])

    with settings(spark, NO_BROADCAST):
        sums = events.reduce_by_key(lambda part_df: part_df.groupBy("key").sum("id"))
        joined_df = join_bucketed_parts(sums, [keys.attach("bucketed_keys")], "key")
        _, regular_plan, skewed_plan = get_physical_plan(joined_df).split(
            "SortMergeJoin"
        )
        assert (
            "Exchange" not in regular_plan
            and "partial_sum" in skewed_plan.rpartition("Exchange")[2]
        )
        assert_same_rows(joined_df, tables["events"].groupBy("key").sum("id").dropna())


def test_attach_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    write_buckets(spark.range(1), str(tmp_path / "rows"), "id", 2)
    with pytest.raises(ValueError, match="would delete"):
        BucketedTable(spark, str(tmp_path / "rows")).attach("precious")
    assert spark.table("precious").count() == 3
