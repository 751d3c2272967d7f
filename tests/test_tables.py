"""Tests for CSV round trips and for reading tables with declared schemas from CSV files and the catalog."""

import csv
import io
import random

import pandas as pd
import pytest

from tests.made_files import write_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_transaction,
    write_tables,
)
from wardline.plans import (
    inventory,
    opioids,
    opioids_sql,
    registry,
    registry_sql,
    study,
    study_sql,
)
from wardline.plans.adverse_events import adverse_event_extract
from wardline.plans.deliveries import contacts_csv_round_trip
from wardline.sources.csv_tables import QUARANTINE_SETTING, read_csv
from wardline.sources.store import Store
from wardline.sources.tables import read_table

LOG_HEADER = "TransactionID,Machine,Day,Medication,Type,AmtRemaining"


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(6)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        '\\"',
        "#",
        "é",
        "007",
        "None",
        "null",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=4)) for _ in range(300)),
        "x" * 10_000,
    ]
    rows = [(None, None, None, None)] + [
        (i, 1, rng.choice(texts), text) for i, text in enumerate(texts)
    ]
    columns = ["patient_id", "snapshot_no", "phone_no", "address"]
    data_dir = write_tables(
        tmp_path, contacts=[dict(zip(columns, row, strict=True)) for row in rows]
    )

    round_trip_df = contacts_csv_round_trip(
        spark, data_dir, output=str(tmp_path / "out")
    )
    (part_file,) = tmp_path.glob("out/*/contacts/*.csv")
    header, *records = csv.reader(
        io.StringIO(part_file.read_bytes().decode(), newline=""), strict=True
    )
    assert header == columns
    assert_same_rows(
        records,
        [["" if value is None else str(value) for value in row] for row in rows],
    )
    assert_same_rows(
        round_trip_df,
        [[None if value == "" else value for value in row] for row in rows],
    )


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "with index.csv": ",TransactionID,Machine,Day,Medication,Type,AmtRemaining\r\n"
        '0,Z,1,2020-01-01,"a,\r\nb",Withdrawal,2.0\r\n\r\n1,A,1,2020-01-01,"a,\r\nb",Refill,"9"\r\n',
        "moved.csv": "\N{BYTE ORDER MARK}Type,TransactionID,Machine,Day,AmtRemaining,Medication\n"
        "Refill,C,2,2020-01-01,0,007\n",
    }
    input_dir = write_files(tmp_path, files)
    assert_same_rows(
        inventory.stockout_counts(spark, "unused", log=input_dir),
        [(1, "a,\r\nb", 2, 1, 1, 0), (2, "007", 1, 0, 1, 1)],
    )
    assert_same_rows(
        inventory.early_refills(spark, "unused", log=input_dir),
        [("A", 1, "a,\r\nb", day("2020-01-01"), 2, 9)],
    )


def test_missing_column_raises_error(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "PatientID,Age\n1,20\n"})
    with pytest.raises(ValueError, match="icd_code"):
        read_table(spark, "unused", "diagnoses", input_dir)


def test_extract_from_unpacked_drug_tables(spark, tmp_path):
    content = "caseid$PROD_AI\r\n1$PHENYTOIN\r\n2$OTHER\r\n"
    input_dir = write_files(
        tmp_path, {"2020Q1/DRUG.txt": content, "2020Q4/DRUG.txt": content}
    )
    extract_df = adverse_event_extract(
        spark, "unused", unpacked=f"{input_dir}/*/DRUG*.txt"
    )
    assert_same_rows(
        extract_df.select("caseid", "prod_ai", "report_period"),
        [(1, "PHENYTOIN", "2020Q1")],
    )


def test_reads_unquoted_csv_with_custom_delimiter(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.txt": 'prod_ai$caseid\r\n"open$1\r\nA\\B$n/a\r\n'}
    )
    schema = {"caseid": "bigint", "prod_ai": "string"}
    df = read_csv(spark, input_dir, schema, separator="$", quoted=False, lenient=True)
    assert_same_rows(df, [(1, '"open'), (None, "A\\B")])


def test_jobs_match_reference_sql_for_csv_and_catalog_sources(
    spark, sample_data, tmp_path
):
    def export_csv(table):
        pd.read_parquet(f"{sample_data}/{table}.parquet").to_csv(
            tmp_path / f"{table}.csv"
        )
        return str(tmp_path / f"{table}.csv")

    eligible_df = registry.ptsd_eligible_patients(
        spark, "unused", diagnoses=export_csv("diagnoses")
    )
    assert_matches_sql(eligible_df, registry_sql.PTSD_ELIGIBLE_PATIENTS, sample_data)
    analytic_df = study.ptsd_analytic_table(
        spark, "unused", study=export_csv("study_cohort")
    )
    assert_matches_sql(analytic_df, study_sql.PTSD_ANALYTIC_TABLE, sample_data)

    read_table(spark, sample_data, "rx_second").createOrReplaceTempView("second_feed")
    linked_df = opioids.dual_enrollment_link(
        spark, "unused", first=export_csv("rx_first"), second="table:second_feed"
    )
    assert_matches_sql(linked_df, opioids_sql.DUAL_ENROLLMENT_LINK, sample_data)

    # The CSV files exported above also form a valid data directory.
    assert_matches_sql(
        study.questionnaire_scores(spark, str(tmp_path)),
        study_sql.QUESTIONNAIRE_SCORES,
        sample_data,
    )


def test_headerless_code_list_preserves_leading_and_trailing_zeros(spark, tmp_path):
    write_files(tmp_path, {"codes.csv": '001.10,"Stress, acute"\n001.1,Other\n'})
    data_dir = write_tables(
        tmp_path,
        diagnoses=[
            {"patient_id": 1, "icd_code": code} for code in ("001.10", "001.10", "1.1")
        ],
    )
    matched_df = registry.diagnosis_code_search(
        spark,
        data_dir,
        keywords=["STRESS"],
        code_list=str(tmp_path / "codes.csv"),
        code_list_columns=["icd_code", "short_description"],
    )
    assert_same_rows(
        matched_df, [("STRESS", "ICD-10", "001.10", "stress, acute", 2, 1)]
    )


def make_log_csv(*rows):
    columns = (
        "transaction_id",
        "machine_id",
        "txn_day",
        "medication",
        "txn_type",
        "amt_remaining",
    )
    return "\n".join(
        [LOG_HEADER, *(",".join(str(row[name]) for name in columns) for row in rows)]
    )


@pytest.mark.parametrize(
    "job",
    [
        inventory.early_refills,
        inventory.dispense_sequence_numbers,
        inventory.emergency_empty_spells,
        inventory.machine_space_reallotment,
    ],
)
def test_csv_transactions_are_deduplicated_to_match_parquet(spark, tmp_path, job):
    events = [("Withdrawal", 0), ("Refill", 10), ("Withdrawal", 4), ("Refill", 9)]
    txn1, txn2, txn3, txn4 = (
        make_transaction(i, *event) for i, event in enumerate(events, start=8)
    )
    lookups = {
        "machines": [],
        "medications": [{"med_name": "urgent", "emergency_status": "Yes"}],
    }
    write_files(
        tmp_path / "dispense_log.csv",
        {
            "1.csv": make_log_csv(txn1, txn2, txn2),
            "2.csv": make_log_csv(txn2, txn3, txn1, txn4),
        },
    )
    parquet_dir = write_tables(
        tmp_path / "parquet", dispense_log=[txn1, txn2, txn3, txn4], **lookups
    )
    assert_same_rows(
        job(spark, write_tables(tmp_path, **lookups)), job(spark, parquet_dir)
    )


def test_bad_records_raise_error_or_are_quarantined(spark, tmp_path):
    bad_records = {
        "B,1,2020-01-02 00:00:00,x,Refill,5": "txn_day is no date",
        "C,1,2020-01-03,x, y,Refill,5": "wrong number of fields",
        "D,1,2020-01-03": "wrong number of fields",
    }
    input_dir = write_files(
        tmp_path / "log",
        {
            "a.csv": "\n".join(
                [LOG_HEADER, "A,1,2020-01-01,x,Refill,NA", *bad_records, ""]
            )
        },
    )
    with pytest.raises(ValueError, match="3 bad records"):
        inventory.stockout_counts(spark, "unused", log=input_dir)

    quarantine_session = spark.newSession()
    quarantine_session.conf.set(QUARANTINE_SETTING, str(tmp_path / "bad"))
    assert_same_rows(
        inventory.stockout_counts(quarantine_session, "unused", log=input_dir),
        [(1, "x", 1, 0, 1, 0)],
    )
    quarantined_rows = Store(spark, tmp_path / "bad").latest("bad_records").collect()
    assert {row.record.strip(): row.problem for row in quarantined_rows} == bad_records


def test_machine_id_can_be_overridden_per_file(spark, tmp_path):
    log_csv = make_log_csv(make_transaction(1, "Refill", 5))
    input_dir = write_files(
        tmp_path,
        {"first.csv": log_csv, "second one.csv": log_csv, "third.csv": log_csv},
    )
    machine_id_by_file = {"second one.csv": 2, "third.csv": 3}
    counts_df = inventory.stockout_counts(
        spark, "unused", log=input_dir, machine_of_file=machine_id_by_file
    )
    assert_same_rows(
        counts_df.select("machine_id", "refills"), [(1, 1), (2, 1), (3, 1)]
    )
