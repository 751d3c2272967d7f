"""Quoted CSV parsing matches Python's csv.reader regardless of split boundaries. All test data is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.made_files import write_files
from tests.support import assert_same_rows, override_split_size
from wardline.plans.deliveries import large_csv_load
from wardline.sources import csv_records
from wardline.sources.csv_records import CsvDialect, RecordScan
from wardline.sources.store import Store


def generate_edge_case_csv(seed, separator):
    rng = random.Random(seed)
    tokens = [
        '""',
        separator,
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "é😀",
        "￿",
        "\x00",
        "text",
    ]

    def generate_field():
        unquoted = rng.choice(
            ["", "plain", " spaced ", "5'10\" tall", 'a""b', "back\\", "#"]
        )
        quoted = (
            '"' + "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 3, 40]))) + '"'
        )
        return rng.choice([unquoted, unquoted, quoted, quoted, quoted + 'tail"'])

    records = (
        separator.join(generate_field() for _ in range(rng.randint(1, 4)))
        for _ in range(120)
    )
    return (
        "".join(record + rng.choice(["\n", "\n", "\r\n", "\n\n"]) for record in records)
        + "last"
    )


def reference_parse_records(text, separator):
    reader = csv.reader(io.StringIO(text, newline="\n"), delimiter=separator)
    first_line = 1
    records = []
    for fields in reader:
        if fields:
            records.append((len(records), first_line, fields))
        first_line = reader.line_num + 1
    return records


@pytest.mark.parametrize(
    ("piece_bytes", "batch_lines", "separator"),
    [(7, 9999, ","), (300, 5, "|"), (2**20, 9, "\t")],
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, piece_bytes, batch_lines, separator
):
    late_header_csv = "\n" * 20 + '"two\nlines"\n' + "bare\n" * 50
    files = {
        "a.csv": generate_edge_case_csv(1, separator),
        "b.csv": late_header_csv,
        "empty.csv": "",
    }
    with override_split_size(spark, piece_bytes, batch_lines):
        scan = RecordScan(spark, write_files(tmp_path, files), CsvDialect(separator))
    name = F.substring_index("file_path", "/", -1)
    fields = scan.dialect.fields(F.col("text"))
    records_df = (
        scan.headers()
        .union(scan.rows())
        .select(name, "record_no", "first_line", fields)
    )
    assert_same_rows(
        records_df,
        [
            (name, *record)
            for name in files
            for record in reference_parse_records(files[name], separator)
        ],
    )
    assert scan.pieces.count() >= len(files["a.csv"]) // piece_bytes // 3


def test_invalid_records_are_quarantined_with_line_number_and_raw_text(spark, tmp_path):
    lines = ['\N{BYTE ORDER MARK}"Address",ID', '"1 Elm St', 'Flat ""A""",7']
    lines += ['"2 Oak St', 'rear",8,resent', "x,seven", ",9"]
    write_files(tmp_path, {"list.csv": "\n".join([*lines, 'y,"never', "closed"])})
    with override_split_size(spark, 10):
        schema = {"patient_id": "bigint", "address": "string"}
        output = str(tmp_path / "out")
        loaded_df = large_csv_load(
            spark,
            "unused",
            file=str(tmp_path / "list.csv"),
            schema=schema,
            output=output,
        )
    valid_rows = [(1, 2, "ok", 7, '1 Elm St\nFlat "A"'), (4, 7, "ok", 9, None)]
    invalid_rows = [
        (2, 4, "bad_shape", None, None),
        (3, 6, "bad_value", None, None),
        (5, 8, "bad_shape", None, None),
    ]
    assert_same_rows(loaded_df, valid_rows + invalid_rows)
    assert_same_rows(Store(spark, output).latest("rows"), valid_rows)
    assert_same_rows(
        Store(spark, output)
        .latest("quarantine")
        .select("first_line", "problem", "record"),
        [
            (4, "wrong number of fields", '"2 Oak St\nrear",8,resent'),
            (6, "patient_id is no bigint", "x,seven"),
            (8, "unclosed quote", 'y,"never\nclosed'),
        ],
    )


def test_reads_gzip_file_with_very_long_field(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b'note\n"' + b'x"",' * 200_000 + b'\n"\n')
    )
    scan = RecordScan(spark, str(tmp_path))
    assert scan.rows().select(scan.dialect.fields(F.col("text"))).collect() == [
        (['x",' * 200_000 + "\n"],)
    ]


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    input_dir = write_files(tmp_path, {"a.csv": 'id\n1\n"2\n' + "more\n" * 100})
    with override_split_size(spark, 50), pytest.raises(
        ValueError, match="record 2 of .*a.csv opens a quote"
    ):
        RecordScan(spark, input_dir)
