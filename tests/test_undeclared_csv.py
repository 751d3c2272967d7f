"""Tests that CSV files without a schema or header can be read across input splits. All data is synthetic."""

import csv
import datetime
import io

from tests.made_files import write_files
from tests.support import assert_same_rows, override_split_size, day, settings
from wardline.operators.frames import inline_table, with_inferred_types
from wardline.sources.csv_tables import QUARANTINE_SETTING, read_headerless_csv
from wardline.sources.store import Store
from wardline.sources.tables import read_delivery, read_source, read_table


def format_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def test_quoted_csv_is_parsed_and_typed_across_split_boundaries(spark, tmp_path):
    start_date = day("2020-02-01")
    rows = [
        (
            n,
            f"{n:05d}",
            f'{n} Elm St,\r\nFlat "A"\n',
            n / 4,
            start_date + datetime.timedelta(n),
        )
        for n in range(300)
    ]
    input_dir = write_files(
        tmp_path,
        {"a.csv": format_csv([("ID", "Zip", "Address", "Dose (mg)", "Visit"), *rows])},
    )
    with override_split_size(spark, 701):
        df = read_source(spark, input_dir)
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,zip:string,address:string,dose_mg:double,visit:date>"
    )
    assert_same_rows(df, rows)


def test_schema_merges_file_headers_and_partition_columns(spark, tmp_path):
    files = {
        "site=a b/1.csv": ",ID,Dose,dose\n0,1,5,6\n",
        "site=c/1.csv": "Note,dose,id\nx,7,2\ntoo,short\n",
    }
    df = read_delivery(spark, write_files(tmp_path, files | {"site=c/empty.csv": ""}))
    assert df.columns == ["c0", "id", "dose", "dose_3", "note", "site"]
    expected = [
        ("0", "1", "5", "6", None, "a b"),
        (None, "2", "7", None, "x", "c"),
        (*[None] * 5, "c"),
    ]
    assert_same_rows(df, expected)
    assert read_delivery(spark, f"{tmp_path}/site=c/empty.csv") is None


def test_declared_column_can_be_a_partition_column(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "machine_id=7/a.csv": "department\nICU\n",
            "machine_id=8/a.csv": "department\nER\n",
        },
    )
    assert_same_rows(
        read_table(spark, "unused", "machines", input_dir), [(7, "ICU"), (8, "ER")]
    )


def test_headerless_csv_quarantines_bad_records_with_line_numbers(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": '001.10,"Stress,\nacute"\n002,unquoted, comma\n003,\n'},
    )
    with override_split_size(spark, 9), settings(
        spark, {QUARANTINE_SETTING: str(tmp_path / "bad")}
    ):
        codes_df = read_headerless_csv(spark, input_dir, ["code", "description"])
    assert_same_rows(codes_df, [("001.10", "Stress,\nacute"), ("003", None)])
    quarantined_df = Store(spark, tmp_path / "bad").latest("bad_records")
    assert_same_rows(
        quarantined_df.select("first_line", "record"), [(3, "002,unquoted, comma")]
    )


def test_type_is_inferred_only_when_cast_is_lossless(spark):
    cases = [
        ("bigint", ["0", "-9223372036854775808", "NA"]),
        ("double", ["1", "0.5", "-1e3"]),
        ("double", ["25.0", "nan", None]),
        ("boolean", ["True", "false", None]),
        ("date", ["2020-02-29", "NaT", None]),
        ("timestamp", ["2020-02-29", "2020-03-01 12:30:00", "2020-03-01T12:30:00Z"]),
        ("string", ["1", "2", "007"]),
        ("string", ["309.81", "001.10", None]),
        ("string", ["+15550100", None, None]),
        ("string", ["1", "9223372036854775808", None]),
        ("string", ["2020-02-29", "2021-02-29", None]),
        ("string", ["1", "true", "NA"]),
        ("string", ["NA", None, None]),
    ]
    expected_types, values = zip(*cases, strict=True)
    raw_df = inline_table(
        spark,
        zip(*values, strict=True),
        ", ".join(f"`a.{i}` string" for i in range(len(cases))),
    )
    typed_df = with_inferred_types(raw_df)
    assert tuple(dtype for _, dtype in typed_df.dtypes) == expected_types
    columns = [column.to_pylist() for column in typed_df.toArrow().columns]
    assert columns[:4] == [
        [0, -(2**63), None],
        [1, 0.5, -1000],
        [25, None, None],
        [True, False, None],
    ]
    assert columns[6:] == list(values[6:])
    assert with_inferred_types(raw_df.limit(0)).dtypes == raw_df.dtypes
