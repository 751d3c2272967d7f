"""Test reconciliation and validation checks on delivered tables."""

from pyspark.sql import functions as F

from tests.support import assert_same_rows, write_tables
from wardline.operators.frames import inline_table
from wardline.operators.reconcile import (
    check_subsets,
    check_value_sets,
    column_differences,
    row_differences,
)
from wardline.plans.adverse_events import (
    adverse_event_extract,
    adverse_event_extract_check,
)
from wardline.plans.bmi import bmi_cohort_check, build_contact_lists
from wardline.plans.deliveries import key_uniqueness_check
from wardline.sources.csv_tables import write_csv
from wardline.sources.store import Store

SCHEMA = "list string, id int, phone string"
ROWS = [("a", 1, "x"), ("a", 2, None), ("b", 1, "x")]


def test_check_subsets_returns_first_applicable_verdict(spark):
    expected_df = inline_table(spark, ROWS, SCHEMA)
    candidates = {
        "shuffled": inline_table(spark, ROWS[::-1], SCHEMA).select(
            F.lit(0).alias("Unnamed: 0"), "phone", "id", "list"
        ),
        "short": inline_table(spark, ROWS[1:], SCHEMA).withColumn("extra", F.lit(1)),
        "narrow": expected_df.drop("phone"),
        "edited": expected_df.fillna(""),
        "absent": None,
    }
    report_rows = check_subsets(
        expected_df, candidates, "list", ["a", "unused"]
    ).collect()
    assert {
        row.candidate: tuple(row)[2:] for row in report_rows if row.list == "a"
    } == {
        "shuffled": (2, 2, 0, 0, "match"),
        "short": (2, 1, 1, 0, "rows_differ"),
        "narrow": (2, 2, 1, 1, "columns_differ"),
        "edited": (2, 2, 1, 1, "content_differs"),
        "absent": (2, None, None, None, "missing"),
    }
    assert ("edited", "unused", 0, 0, 0, 0, "match") in map(tuple, report_rows)


def test_check_value_sets_classifies_set_relationships(spark):
    def make_df(letters):
        return inline_table(spark, [(letter,) for letter in letters], "name string")

    cases = {"equal": "baa", "more": "abc", "fewer": "", "different": "ac"}
    report_df = check_value_sets(
        make_df("ab"),
        {verdict: make_df(letters) for verdict, letters in cases.items()},
        "name",
    )
    assert_same_rows(
        report_df.select("candidate", "verdict"),
        [(verdict, verdict) for verdict in cases],
    )
    assert (
        check_value_sets(make_df("ab"), {"late": None}, "name").first().verdict
        == "missing"
    )


def test_row_differences_ignores_order_but_counts_duplicates(spark):
    df = inline_table(spark, ROWS, SCHEMA)
    assert row_differences(df, inline_table(spark, ROWS[::-1], SCHEMA)).isEmpty()
    assert_same_rows(
        row_differences(df, inline_table(spark, [*ROWS, ROWS[1]], SCHEMA)),
        [("a", 2, None, 1, 2)],
    )


def test_columns_are_compared_by_position(spark):
    expected_df = inline_table(spark, [], SCHEMA)
    diff_df = column_differences(
        expected_df,
        {"same": expected_df, "narrow": expected_df.drop("id"), "absent": None},
    )
    assert_same_rows(
        diff_df, [("narrow", 2, "id", "phone"), ("narrow", 3, "phone", None)]
    )


def test_cohort_check_validates_csv_and_parquet_deliveries(
    spark, sample_data, tmp_path
):
    write_csv(build_contact_lists(spark, sample_data, 2), str(tmp_path / "good"))
    build_contact_lists(spark, sample_data, 1).write.parquet(
        str(tmp_path / "stale"), partitionBy="cohort"
    )
    deliveries = {name: str(tmp_path / name) for name in ("good", "stale", "absent")}
    report_df = bmi_cohort_check(
        spark, sample_data, deliveries=deliveries, output=str(tmp_path / "out")
    )
    expected = [("good", "match"), ("stale", "rows_differ"), ("absent", "missing")] * 4
    assert_same_rows(report_df.select("candidate", "verdict"), expected)
    assert len(list(tmp_path.glob("out/*/verdicts/candidate=*"))) == 3


def test_extract_check_accepts_csv_with_index_column(spark, sample_data, tmp_path):
    extract = adverse_event_extract(spark, sample_data).toPandas()
    extract.to_csv(tmp_path / "indexed.csv")
    deliveries = {
        "indexed": str(tmp_path / "indexed.csv"),
        "absent": str(tmp_path / "absent.csv"),
    }
    report_df = adverse_event_extract_check(
        spark, sample_data, deliveries=deliveries, output=str(tmp_path / "out")
    )
    assert_same_rows(
        report_df,
        [
            ("indexed", len(extract), 9, True, 0, 0, "equal"),
            ("absent", *[None] * 5, "missing"),
        ],
    )
    assert_same_rows(
        Store(spark, tmp_path / "out").latest("expected_names"),
        zip(set(extract.prod_ai)),
    )


def test_key_uniqueness_handles_nulls_duplicates_and_empty_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        contacts=[
            {"patient_id": patient_id}
            for patient_id in (1, 1, 1, 2, 2, 3, None, None, None, None)
        ],
        machines=[{"machine_id": 1}, {"machine_id": 2}],
        medications=[{"med_name": "a"}, {"med_name": None}],
        diagnoses=[],
    )
    keys = {
        "contacts": "patient_id",
        "machines": "machine_id",
        "medications": "med_name",
        "diagnoses": "row_no",
    }
    assert_same_rows(
        key_uniqueness_check(spark, data_dir, keys=keys),
        [
            ("contacts", "patient_id", 10, 4, 4, 3, 2, 3, False),
            ("machines", "machine_id", 2, 2, 0, 2, 0, 1, True),
            ("medications", "med_name", 2, 3, 1, 1, 0, 1, False),
            ("diagnoses", "row_no", 0, 4, 0, 0, 0, 0, True),
        ],
    )
