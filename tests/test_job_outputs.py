"""Tests for job side outputs, parameters, reruns and recovery from interruptions."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_prescription,
    run_sql,
    read_table_rows,
    write_tables,
)
from wardline.clinical.bmi_cohorts import COHORTS, CONTACT_LIST
from wardline.plans import (
    adverse_events,
    adverse_events_sql,
    bmi,
    bmi_sql,
    inventory,
    opioids,
    prescriptions,
    registry,
    study,
)
from wardline.sources.store import Store


def test_cohort_contact_lists_are_sorted_and_replaced_on_rerun(
    spark, sample_data, tmp_path
):
    default_df = bmi.bmi_cohort_contacts(spark, sample_data, output=str(tmp_path))
    for cohort in COHORTS:
        parts = [
            pq.ParquetFile(path).read()
            for path in sorted(tmp_path.glob(f"*/contacts/cohort={cohort}/*.parquet"))
        ]
        ids = [
            patient_id
            for part in parts
            for patient_id in part["patient_id"].to_pylist()
        ]
        assert ids == sorted(ids) and parts[0].column_names == [
            "patient_id",
            "phone_no",
            "address",
        ]

    stricter_df = bmi.bmi_cohort_contacts(
        spark, sample_data, bmi_cutoff=40, high_bmi_cutoff=45, output=str(tmp_path)
    )
    assert (
        0
        < Store(spark, tmp_path).latest("contacts").count()
        == stricter_df.count()
        < default_df.count()
    )


def test_cohort_refresh_is_resumable_and_idempotent(
    spark, awkward_data, tmp_path, stopping_after
):
    store = Store(spark, tmp_path)
    with stopping_after("changes"):
        bmi.bmi_cohort_refresh(spark, awkward_data, output=store.path)
    assert_same_rows(
        store.latest("contacts", CONTACT_LIST),
        bmi.build_contact_lists(spark, awkward_data, 1),
    )
    for _ in range(2):
        assert_matches_sql(
            bmi.bmi_cohort_refresh(spark, awkward_data, output=store.path),
            bmi_sql.BMI_COHORT_REFRESH,
            awkward_data,
        )
    assert_same_rows(
        store.latest("contacts", CONTACT_LIST),
        bmi.build_contact_lists(spark, awkward_data, 2),
    )


def test_extract_reports_row_counts_per_quarter(spark, awkward_data, tmp_path):
    adverse_events.adverse_event_extract(
        spark, awkward_data, ingredient="Gamma", fiscal_year=2019, output=str(tmp_path)
    )
    sql = """SELECT report_period, count(*) FROM drug_reports
        WHERE prod_ai LIKE '%GAMMA' AND report_period = '2019Q3' GROUP BY 1"""
    assert_same_rows(
        Store(spark, tmp_path).latest("rows_per_quarter"), run_sql(sql, awkward_data)
    )


def test_upsert_resumes_and_applies_each_quarter_exactly_once(
    spark, tmp_path, stopping_after
):
    deliveries = [
        ("2019Q1", 11, 1),
        ("2019Q1", 11, 2),
        ("2019Q2", 12, 1),
        ("2019Q3", 11, 3),
    ]
    rows = [
        {
            "report_period": period,
            "primaryid": version,
            "drug_seq": drug_seq,
            "caseid": 1,
        }
        for period, version, drug_seq in deliveries
    ]
    initial_dir = write_tables(tmp_path / "early", drug_reports=rows[:2])
    updated_dir = write_tables(tmp_path / "later", drug_reports=rows)
    store = Store(spark, tmp_path / "out")

    assert (
        adverse_events.drug_report_version_upsert(
            spark, initial_dir, output=store.path
        ).count()
        == 2
    )
    with stopping_after("rows"):
        adverse_events.drug_report_version_upsert(spark, updated_dir, output=store.path)
    for _ in range(2):
        cases_df = adverse_events.drug_report_version_upsert(
            spark, updated_dir, output=store.path
        )
    assert_matches_sql(
        cases_df, adverse_events_sql.DRUG_REPORT_VERSION_UPSERT, updated_dir
    )
    assert [
        len(store.labelled(f"quarter-2019Q{quarter}")) for quarter in (1, 2, 3)
    ] == [1, 1, 1]


def test_attrition_writes_lost_patients(spark, awkward_data, tmp_path):
    counts = registry.ptsd_study_attrition(
        spark, awkward_data, codes=["001"], min_age=40, output=str(tmp_path)
    ).first()
    sql = """SELECT DISTINCT patient_id FROM diagnoses ANTI JOIN study_cohort USING (patient_id)
        WHERE icd_code = '001' AND age = 40"""
    expected = run_sql(sql, awkward_data)
    assert_same_rows(
        Store(spark, tmp_path).latest("lost_patients").select("patient_id"), expected
    )
    assert counts.lost_patients == len(expected) > 0


def test_analytic_table_is_registered_in_catalog(
    spark, sample_data, awkward_data, tmp_path
):
    for data_dir in (sample_data, awkward_data):
        study.ptsd_analytic_table(
            spark, data_dir, table_name="analytic_under_test", output=str(tmp_path)
        )
        assert spark.table("analytic_under_test").count() == len(
            read_table_rows(data_dir, "study_cohort")
        )
    counts_df = Store(spark, tmp_path).latest("outcome_counts")
    assert_same_rows(
        counts_df.groupBy("tabulation").sum("frequency"), [("ptsd", 400), ("srb", 400)]
    )


def test_cleaning_applies_custom_mappings_and_reports_invalid_rows(spark, tmp_path):
    first_feed = [
        make_prescription(1, "Oxy", 0.02, "g"),
        make_prescription(1, "oxy", 5.0, "drop"),
        make_prescription(None, "oxy", 1.0),
    ]
    second_feed = [
        make_prescription("000-00-0001", "TRAMADOL", 1.0),
        make_prescription("XXX-XX-0001", "OXY", 1.0),
    ]
    store = Store(spark, tmp_path / "out")
    cleaned_df = prescriptions.rx_clean_feeds(
        spark,
        write_tables(tmp_path, rx_first=first_feed, rx_second=second_feed),
        spellings={"oxy": "oxycodone"},
        factors={"oxycodone": 1.5},
        units_per_mg={"mg": 1, "g": 0.001},
        output=store.path,
    )
    assert_same_rows(
        cleaned_df.select("drug", "opioid", "mme"),
        [("oxycodone", 1, 30.0), ("oxycodone", 1, None), ("tramadol", 0, 0.0)],
    )
    assert_same_rows(
        store.latest("quarantine").select("feed", "raw_id"),
        [("first", None), ("second", "XXX-XX-0001")],
    )
    assert store.latest("missing_mme").count() == 1


def test_outlier_dose_does_not_affect_mme_after_it_ends(spark, tmp_path):
    rows = [
        make_prescription(1, "tramadol", 1200.0, days=30),
        make_prescription(1, "tramadol", 1e31, start="2019-01-05", days=2),
        make_prescription(1, "tramadol", 1199.0, start="2019-01-31"),
        make_prescription(1, "tramadol", 1201.0, start="2019-03-01"),
    ]
    episodes_df = opioids.high_dose_episodes(
        spark, write_tables(tmp_path, rx_first=rows, rx_second=[])
    )
    assert_same_rows(
        episodes_df.select("first_day", "day_count", "peak_mme"),
        [(day("2019-01-01"), 30, 1e30), (day("2019-03-01"), 10, 120.1)],
    )


def test_stockout_totals_respect_year_parameter(spark, awkward_data, tmp_path):
    inventory.stockout_counts(spark, awkward_data, year=2019, output=str(tmp_path))
    sql = """SELECT 2019, count(*) FILTER (txn_type = 'Refill'), count(*) FILTER (amt_remaining = 0)
        FROM (SELECT DISTINCT * FROM dispense_log) WHERE year(txn_day) = 2019"""
    assert_same_rows(
        Store(spark, tmp_path).latest("totals"), run_sql(sql, awkward_data)
    )


def test_restock_advice_never_reduces_emergency_drugs_and_reports_unmatched_keys(
    spark, awkward_data, tmp_path
):
    advice_df = inventory.restock_advice(
        spark, awkward_data, frequent_share=0, rare_share=1, output=str(tmp_path)
    )
    assert_same_rows(
        advice_df.select("emergency", "advice").distinct(),
        [(True, "keep"), (False, "reduce")],
    )
    unmatched_df = (
        Store(spark, tmp_path)
        .latest("unlisted")
        .where(F.col("value").isin("0", "alpha", "Alpha"))
    )
    assert_same_rows(unmatched_df, [("machines", "0"), ("medications", "Alpha")])


def test_upserts_late_arriving_rows_for_processed_quarter(spark, sample_data, tmp_path):
    rows = read_table_rows(sample_data, "drug_reports")
    store = Store(spark, tmp_path / "out")
    late_rows = [rows[0] | {"primaryid": 2**40}, rows[0] | {"caseid": -1}]
    adverse_events.drug_report_version_upsert(spark, sample_data, output=store.path)
    earlier_commits = store.commits()

    updated_dir = write_tables(tmp_path, drug_reports=[*reversed(rows), *late_rows])
    cases_df = adverse_events.drug_report_version_upsert(
        spark, updated_dir, output=store.path
    )
    assert_matches_sql(
        cases_df, adverse_events_sql.DRUG_REPORT_VERSION_UPSERT, updated_dir
    )
    new_labels = [
        commit.label for commit in store.commits() if commit not in earlier_commits
    ]
    assert new_labels == [f"quarter-{rows[0]['report_period']}"]


@pytest.mark.parametrize(
    "job",
    [
        bmi.bmi_cohort_contacts,
        bmi.bmi_workbook_contact_pull,
        registry.ptsd_eligible_patients,
        opioids.dual_enrollment_link,
        inventory.restock_advice,
    ],
)
def test_catalog_table_contains_only_latest_run(
    spark, sample_data, empty_data, tmp_path, job
):
    for data_dir in (sample_data, sample_data, empty_data):
        result_df = job(spark, data_dir, table_name="newest_run", output=str(tmp_path))
        assert spark.table("newest_run").dtypes == result_df.dtypes
        assert_same_rows(spark.table("newest_run"), result_df)


def test_reconciles_delivered_csv_lists_against_expected_cohorts(
    spark, sample_data, tmp_path
):
    contacts_pdf = bmi.build_contact_lists(spark, sample_data, 2).toPandas()
    store = Store(spark, tmp_path / "out")
    for cohort, cohort_pdf in contacts_pdf.groupby("cohort"):
        cohort_pdf.drop(columns="cohort").rename(columns=bmi.HEADINGS).to_csv(
            tmp_path / f"{cohort}.csv"
        )

    def run_corrections():
        corrections_df = bmi.delivered_list_corrections(
            spark, sample_data, folder=str(tmp_path), output=store.path
        )
        return corrections_df, [
            row.verdict for row in store.latest("verdicts").orderBy("cohort").collect()
        ]

    checks_df = bmi.bmi_cohort_check(
        spark, sample_data, deliveries={"clinic": str(tmp_path)}
    )
    corrections_df, verdicts = run_corrections()
    assert (
        corrections_df.isEmpty()
        and verdicts == [row.verdict for row in checks_df.collect()] == ["match"] * 4
    )

    first_row, *other_rows = (
        contacts_pdf[contacts_pdf.cohort == COHORTS[0]]
        .replace("", None)
        .itertuples(index=False)
    )
    modified_rows = [
        first_row._replace(phone_no="wrong"),
        *other_rows,
        (COHORTS[0], -5, None, None),
        (COHORTS[0], None, "no id", None),
    ]
    pd.DataFrame(modified_rows, columns=["Cohort", "ID", "PhoneNo", "Address"]).to_csv(
        tmp_path / f"{COHORTS[0]}.csv"
    )
    (tmp_path / f"{COHORTS[1]}.csv").unlink()
    (tmp_path / f"{COHORTS[2]}.csv").write_bytes(b"\x00\xff not a list")
    corrections_df, verdicts = run_corrections()
    assert verdicts == ["differs", "missing", "unreadable", "match"]
    assert_same_rows(
        corrections_df.where(F.col("cohort") == COHORTS[0]),
        [
            (*first_row, "add", "contact"),
            (*modified_rows[0], "remove", "contact"),
            (*modified_rows[-2], "remove", "membership"),
        ],
    )


def test_builds_cohorts_from_catalog_tables(spark, sample_data):
    for name in ("height_weight", "contacts"):
        spark.read.parquet(f"{sample_data}/{name}.parquet").createOrReplaceTempView(
            f"clinic_{name}"
        )
    sources = {
        "measurements": "table:clinic_height_weight",
        "contacts": "table:clinic_contacts",
    }
    assert_matches_sql(
        bmi.bmi_cohort_contacts(spark, "unused", **sources),
        bmi_sql.BMI_COHORT_CONTACTS,
        sample_data,
    )
