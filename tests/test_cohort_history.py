"""Tests that contact list history is preserved across reruns and failures. All patient data is synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.made_files import write_files, workbook
from tests.support import assert_same_rows, write_tables
from wardline.plans.bmi import bmi_cohort_refresh
from wardline.plans.cohort_history import (
    bmi_cohort_history,
    bmi_cohort_lists,
    bmi_cohort_update,
)


def delivery(folder, weights):
    patients = [{"patient_id": patient_id, "snapshot_no": 1} for patient_id in weights]
    measurements = [
        row | {"age": 40, "height_cm": 100.0, "weight_kg": weights[row["patient_id"]]}
        for row in patients
    ]
    return write_tables(
        folder,
        height_weight=measurements,
        contacts=[row | {"address": "Elm St"} for row in patients],
    )


def test_history_tracks_runs_with_different_inputs_and_cutoffs(
    spark, tmp_path, stopping_after
):
    store = str(tmp_path / "store")
    bmi_cohort_update(
        spark, delivery(tmp_path, {2: 31.0, 1: 31.0, 3: 28.0}), store=store
    )
    # The second input overwrites the first at the same path.
    second_input = delivery(tmp_path, {1: 31.0, 2: 29.0})
    with stopping_after("events"):
        bmi_cohort_update(spark, second_input, store=store)
    for _ in range(2):
        assert_same_rows(
            bmi_cohort_update(spark, second_input, store=store),
            [("Criteria_1", 2, None, "Elm St", 2, -1)],
        )

    sheets = {
        "HeightWeight": [
            ["ID", "Age", "Height (cm)", "Weight (kg)"],
            [1, 40, 100, 31],
            [2, 39, 100, 29],
        ],
        "Contact Info": [["ID", "Address"], [1, "Oak St"], [2, "Elm St"]],
    }
    workbook_dir = write_files(
        tmp_path / "books", dict.fromkeys(["a.xlsx", "again.xlsx"], workbook(sheets))
    )
    bmi_cohort_update(
        spark,
        "unused",
        store=store,
        workbooks=workbook_dir,
        bmi_cutoff=29,
        age_cutoff=40,
    )
    assert_same_rows(
        bmi_cohort_history(spark, "unused", store=store).drop("phone_no"),
        [
            ("Criteria_1", 1, "Elm St", 1, 2),
            ("Criteria_1", 1, "Oak St", 3, 3),
            ("Criteria_3", 1, "Oak St", 3, 3),
            ("Criteria_1", 2, "Elm St", 1, 1),
            ("Criteria_1", 2, "Elm St", 3, 3),
        ],
    )

    bmi_cohort_lists(
        spark, "unused", store=store, run=1, output=str(tmp_path / "lists")
    )
    files = sorted(tmp_path.glob("lists/*/contacts/cohort=Criteria_1/*.parquet"))
    assert [
        patient_id
        for file in files
        for patient_id in pq.read_table(file)["patient_id"].to_pylist()
    ] == [1, 2]
    assert bmi_cohort_lists(spark, "unused", store=store).count() == 3
    with pytest.raises(ValueError, match="no run 4"):
        bmi_cohort_lists(spark, "unused", store=store, run=4)


def test_update_rejects_corrupt_workbook(spark, tmp_path):
    workbook_dir = write_files(
        tmp_path / "books", {"cut.xlsx": "deliberately no workbook"}
    )
    with pytest.raises(ValueError, match="cut.xlsx cannot be used"):
        bmi_cohort_update(
            spark, "unused", store=str(tmp_path / "store"), workbooks=workbook_dir
        )


def test_refresh_accepts_custom_inputs_and_cutoffs(spark, tmp_path):
    delivery(tmp_path, {1: 26.0, 2: 28.0})
    sources = {
        "measurements": f"{tmp_path}/height_weight.parquet",
        "contacts": f"{tmp_path}/contacts.parquet",
    }
    counts_df = bmi_cohort_refresh(
        spark,
        "unused",
        previous=0,
        snapshot=1,
        bmi_cutoff=25,
        high_bmi_cutoff=27,
        **sources,
    )
    assert [row.new_members for row in counts_df.orderBy("cohort").collect()] == [
        2,
        1,
        0,
        0,
    ]
