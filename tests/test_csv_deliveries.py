"""Tests comparing the CSV ingestion jobs with a pure-Python reference implementation."""

import csv
import datetime
import io
import math
import re

import pytest

from tests.made_files import make_inbox_rows, write_inbox
from tests.support import assert_same_rows, day, read_table_rows, write_tables
from wardline.plans.deliveries import (
    claims_csv_ingest,
    csv_schema_inference,
    machine_csv_upsert,
)
from wardline.sources import csv_deliveries
from wardline.sources.csv_deliveries import EXPORT_HEADERS
from wardline.sources.schemas import TABLE_SCHEMAS
from wardline.sources.store import Store

CLAIMS_CSV_HEADER = "Patient ID,Medication,Medication Dose Unit,Medication Dose,Medication Duration,Duration Unit,Visit Date"
EXPORT_CSV_HEADER = ",".join(EXPORT_HEADERS.values())

# Synthetic test files, some intentionally malformed.
EDGE_CASE_FILES = {
    "claims/quoted.csv": (
        f"\N{BYTE ORDER MARK}{CLAIMS_CSV_HEADER}\r\n"
        '000-00-0001,"A, ""B""\r\nC",mg,0.5,25.0,Day,2020-02-29\r\n\r\n'
        ' bad id ,,mg,"1,200",2.5,Day,2019-02-29\r\n'
        f"x,{'long ' * 40_000},mg,nan,3,Day,\r\n"
        'too,short\r\n""\r\n,,,,,,\r\n,,,,,,,'
    ),
    "claims/moved.csv": "Visit Date (EXT),PATIENT ID (EXT),Note\n2020-01-01,7,x\n2020-01-01,7,x\n",
    "claims/header_only.csv": CLAIMS_CSV_HEADER,
    "claims/empty.csv": "",
    "other/types.csv": ",wide,signed,A  b!,blank\n0,9223372036854775808,+1, 1,\n1,1,NaN,2,\n",
    "dispensing/a.csv": (
        f",{EXPORT_CSV_HEADER}\n0,T1,1,2021-02-01,m,Refill,5\n1,T2,1,2021-02-01,m,Refill,1\n2,T2,1,2021-02-01,,,\n"
        "3,,1,2021-02-01,m,Refill,5\n4,T5,x,2021-02-01,m,Refill,5\n5,T6,1,02/01/2021,m,Refill,5\n"
        "6,T0,1,2021-02-01,m,Refill,many\n7,T7,1\n"
    ),
    "dispensing/b.csv": f"{EXPORT_CSV_HEADER}\r\nT1,1,2021-02-01,m,Refill,6\r\nT3,1,2021-02-01,m,Refill,6\r\n",
    "dispensing/c.csv": f'Unnamed: 0,{EXPORT_CSV_HEADER}\n0,T3,2,2021-02-02,"m, 5mg",Refill,-7\n',
}
ARRIVAL_HOURS = {"dispensing/a.csv": 1}
LOG = [
    {
        "transaction_id": f"T{number}",
        "machine_id": 1,
        "txn_day": day("2021-01-01"),
        "amt_remaining": 9,
    }
    for number in (0, 0, 2)
]


def reference_read_files(
    data_dir: str, prefix: str = ""
) -> list[tuple[str, list[str], list[list[str]]]]:
    """Return the path, header and records of each non-empty CSV file, in arrival order."""
    files = []
    for row in sorted(
        read_table_rows(data_dir, "inbox_files"),
        key=lambda row: (row["received_at"], row["file_path"]),
    ):
        if (
            row["file_path"].startswith(prefix)
            and row["file_path"].endswith(".csv")
            and row["content"]
        ):
            header, *records = filter(
                None,
                csv.reader(io.StringIO(row["content"].decode("utf-8-sig"), newline="")),
            )
            files.append((row["file_path"], header, records))
    return files


def reference_parse_value(text: str, dtype: str) -> object:
    try:
        if dtype == "string":
            return text or None
        if dtype == "date":
            return datetime.date.fromisoformat(text) if len(text) == 10 else None
        number = float(text)
    except ValueError:
        return None
    if dtype == "double":
        return number if math.isfinite(number) else None
    return int(number) if number.is_integer() else None


def reference_claims(data_dir: str) -> list[tuple]:
    claims, schema = [], TABLE_SCHEMAS["rx_second"]
    for path, header, records in reference_read_files(data_dir, "claims/"):
        names = [
            name.removesuffix(" (EXT)").lower().replace(" ", "_") for name in header
        ]
        for fields in records:
            raw_row = (
                dict(zip(names, fields, strict=True))
                if len(fields) == len(names)
                else {}
            )
            values = {
                name: reference_parse_value(raw_row.get(name, ""), dtype)
                for name, dtype in schema.items()
            }
            parse_failed = any(
                raw_row.get(name) and value is None for name, value in values.items()
            )
            claims.append(
                (
                    path,
                    (
                        "bad_shape"
                        if not raw_row
                        else "bad_value" if parse_failed else "ok"
                    ),
                    *values.values(),
                )
            )
    return claims


def reference_merge(data_dir: str) -> list[tuple]:
    merged = {
        row["transaction_id"]: (*(row[name] for name in EXPORT_HEADERS), None)
        for row in read_table_rows(data_dir, "dispense_log")
    }
    for path, header, records in reference_read_files(data_dir, "dispensing/"):
        for raw_row in (
            dict(zip(header, fields, strict=True))
            for fields in records
            if len(fields) == len(header)
        ):
            values = [
                reference_parse_value(
                    raw_row[raw_name], TABLE_SCHEMAS["dispense_log"][name]
                )
                for name, raw_name in EXPORT_HEADERS.items()
            ]
            if None not in values[:3] and (
                values[5] is not None or not raw_row["AmtRemaining"]
            ):
                merged[values[0]] = (*values, path)
    return list(merged.values())


@pytest.fixture(autouse=True)
def long_fields_and_small_blocks(monkeypatch):
    monkeypatch.setattr(csv_deliveries, "BLOCK_RECORDS", 2)
    original_limit = csv.field_size_limit(10**6)
    yield
    csv.field_size_limit(original_limit)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, tmp_path):
    if request.param == "sample":
        return sample_data
    return write_tables(
        tmp_path / "data",
        inbox_files=make_inbox_rows(EDGE_CASE_FILES, ARRIVAL_HOURS),
        dispense_log=LOG,
    )


def test_claims_are_loaded_or_quarantined(spark, data_dir, tmp_path):
    expected = reference_claims(data_dir)
    store = Store(spark, tmp_path / "out")
    assert_same_rows(claims_csv_ingest(spark, data_dir, output=store.path), expected)
    assert dict(store.history("prescriptions").dtypes) == TABLE_SCHEMAS["rx_second"]
    assert_same_rows(
        store.history("prescriptions"),
        [claim[2:] for claim in expected if claim[1] == "ok"],
    )

    raw_records = [
        fields
        for _, _, records in reference_read_files(data_dir, "claims/")
        for fields in records
    ]
    quarantined = [
        (*claim[:2], fields)
        for claim, fields in zip(expected, raw_records, strict=True)
        if claim[1] != "ok"
    ]
    assert_same_rows(
        store.history("quarantine").select("file_path", "status", "fields"), quarantined
    )


def test_claims_ingest_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    initial_files = {
        "claims/moved.csv": EDGE_CASE_FILES["claims/moved.csv"],
        "claims/latin1.csv": b"Medication\n\xe9\n",
    }
    claims_csv_ingest(
        spark, write_inbox(tmp_path / "early", initial_files), output=store.path
    )
    second_input = write_inbox(tmp_path / "later", EDGE_CASE_FILES)
    claims_csv_ingest(spark, second_input, output=store.path)
    assert_same_rows(
        claims_csv_ingest(spark, second_input, output=store.path),
        reference_claims(second_input),
    )
    assert_same_rows(
        store.history("problems").drop("detail"), [("claims/latin1.csv", "unreadable")]
    )
    assert len(store.commits()) == 2


def test_upsert_replaces_existing_transactions(spark, data_dir):
    assert_same_rows(machine_csv_upsert(spark, data_dir), reference_merge(data_dir))


def test_upsert_handles_out_of_order_files_and_resumes_after_failure(
    spark, tmp_path, stopping_after
):
    def run_upsert(run_name, paths):
        inbox_rows = make_inbox_rows(
            {path: EDGE_CASE_FILES[path] for path in paths}, ARRIVAL_HOURS
        )
        return machine_csv_upsert(
            spark,
            write_tables(tmp_path / run_name, inbox_files=inbox_rows, dispense_log=LOG),
            output=str(tmp_path / "out"),
        )

    run_upsert("newest_first", ["dispensing/a.csv"])
    quarantine_df = Store(spark, tmp_path / "out").latest("quarantine")
    assert_same_rows(
        quarantine_df.select("file_path", "record_no"),
        [("dispensing/a.csv", record_no) for record_no in range(4, 9)],
    )
    with stopping_after("rows"):
        run_upsert("stopped", EDGE_CASE_FILES)
    run_upsert("resumed", EDGE_CASE_FILES)
    assert_same_rows(
        run_upsert("repeated", EDGE_CASE_FILES),
        reference_merge(str(tmp_path / "repeated")),
    )


def test_schema_inference_selects_narrowest_type(spark, data_dir):
    type_checks = {
        "bigint": lambda text: re.fullmatch("-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": lambda text: text.lower() == "nan"
        or text == text.strip()
        and reference_parse_value(text, "double") is not None,
        "date": lambda text: reference_parse_value(text, "date"),
    }
    expected = []
    for path, header, records in reference_read_files(data_dir):
        for position, raw_name in enumerate(header):
            values = [
                fields[position]
                for fields in records
                if len(fields) == len(header) and fields[position]
            ]
            dtype = next(
                (
                    dtype
                    for dtype, is_valid in type_checks.items()
                    if values and all(map(is_valid, values))
                ),
                "string",
            )
            name = "_".join(re.findall("[a-z0-9]+", raw_name.lower()))
            is_index = position == 0 and raw_name in ("", "Unnamed: 0")
            expected.append((path, position + 1, name, is_index, len(values), dtype))
    assert_same_rows(csv_schema_inference(spark, data_dir), expected)
