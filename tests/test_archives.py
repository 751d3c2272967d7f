"""Tests comparing the archive jobs with a pure-Python reference implementation."""

import csv
import io
import zipfile
from collections import defaultdict
from itertools import zip_longest

import pytest

from tests.made_files import write_files, write_inbox, make_zip
from tests.support import assert_same_rows, read_table_rows, write_tables
from wardline.plans import archives as jobs
from wardline.plans.adverse_events import (
    adverse_event_case_series,
    adverse_event_extract,
)
from wardline.sources.schemas import DRUG_LINE_SCHEMA
from wardline.sources.store import Store
from wardline.streaming.adverse_events import (
    stream_adverse_event_watch,
    get_watch_store,
)

HEADER = "$".join(DRUG_LINE_SCHEMA)
LINE = "11$1$1$PS$Brand$Phenytoin$ORAL$"

# Synthetic test files, some intentionally malformed.
EDGE_CASE_FILES = {
    "reports/2020Q1/plain.zip": make_zip(
        {
            "t/": "",
            "t/drug20q1.pdf": f"{HEADER}\n{LINE}",
            "t/drug20q1.TXT": f'{HEADER}\r\n{LINE}\r\n\r\n{LINE}\r\nn/a$2$3000000000$$"open$ FOSPHENYTOIN $a\rb$\n1$2',
            "t/DRUG_b.txt": "PROD_AI$lot$CaseID\nA\\PHENYTOIN$x$7\nother$phenytoin$8\n$$\nphenytoin$x$9$\n",
        }
    ),
    "reports/2019Q4/bare.zip": make_zip({"drug.txt": HEADER, "drug_empty.txt": ""}),
    "reports/2020Q4/next_year.zip": make_zip({"drug.txt": f"{HEADER}\n{LINE}\n"}),
    "reports/2020Q1/same_case.zip": make_zip({"drug.txt": f"{HEADER}\n{LINE}\n"}),
    "reports/2020Q1/no_table.zip": make_zip({"demo.txt": "x"}),
    "reports/2020Q2/hollow.zip": make_zip({}),
    "reports/2020Q2/cut.zip": make_zip({"drug.txt": f"{HEADER}\n{LINE}\n"})[:60],
    "reports/2020Q3/bad_text.zip": make_zip(
        {"drug1.txt": f"{HEADER}\n{LINE}\n", "drug2.txt": b"prod_ai\n\xff"}
    ),
    "workbooks/not_an_archive.xlsx": make_zip({"drug.txt": f"{HEADER}\n{LINE}\n"}),
}


class ReferenceArchive:
    """Reference parser that reads an entire archive in memory."""

    def __init__(self, path: str, content: bytes):
        self.path, self.period = path, path.split("/")[1]
        self.members = []
        self.headers = {}
        self.lines = []
        self.rejected = []
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            names = [name for name in archive.namelist() if not name.endswith("/")]
            self.members = [
                (
                    name,
                    len(archive.read(name)),
                    "drug" in name.lower() and "txt" in name.lower(),
                )
                for name in names
            ]
            tables = {
                name: archive.read(name).decode()
                for name, _, is_table in self.members
                if is_table
            }
            self.status = "loaded" if tables else "no_drug_table"
        except (zipfile.BadZipFile, UnicodeDecodeError):
            self.status, tables = "unreadable", {}
        for member, text in tables.items():
            header, *records = (
                line.split("$") for line in text.replace("\r\n", "\n").split("\n")
            )
            self.headers[member] = header
            for fields in filter([""].__ne__, records):
                if len(fields) == len(header):
                    self.lines.append(
                        self._typed(
                            dict(zip(map(str.lower, header), fields, strict=True))
                        )
                    )
                else:
                    self.rejected.append((self.period, path, member, "$".join(fields)))

    def _typed(self, fields: dict) -> tuple:
        limits = {"bigint": 2**63, "int": 2**31}
        raw_values = (
            (fields.get(name, ""), dtype) for name, dtype in DRUG_LINE_SCHEMA.items()
        )
        parsed_values = (
            (
                text or None
                if dtype == "string"
                else int(text) if text.isdigit() and int(text) < limits[dtype] else None
            )
            for text, dtype in raw_values
        )
        return (*parsed_values, self.period)

    def matches(self) -> list[tuple]:
        return [line for line in self.lines if "phenytoin" in (line[5] or "").lower()]

    def record(self) -> tuple:
        case_ids = {line[1] for line in self.lines} - {None}
        return (
            self.path,
            self.period,
            self.status,
            len(self.headers),
            len(self.lines),
            len(self.rejected),
            len(case_ids),
        )


def read_reference_archives(data_dir: str) -> list[ReferenceArchive]:
    rows = read_table_rows(data_dir, "inbox_files")
    return [
        ReferenceArchive(row["file_path"], row["content"])
        for row in rows
        if row["file_path"].endswith(".zip")
    ]


def reference_watchlist_counts(archives: list[ReferenceArchive]) -> list[tuple]:
    case_ids_by_key = defaultdict(list)
    for archive in archives:
        for line in archive.matches():
            case_ids_by_key[archive.period, line[5].lower()].append(line[1])
    return [
        (*key, len(ids), len(set(ids) - {None})) for key, ids in case_ids_by_key.items()
    ]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, tmp_path):
    return (
        sample_data
        if request.param == "sample"
        else write_inbox(tmp_path / "data", EDGE_CASE_FILES)
    )


def test_listing_includes_every_archive(spark, data_dir):
    expected = [
        (archive.path, *member)
        for archive in read_reference_archives(data_dir)
        for member in archive.members or [[None] * 3]
    ]
    assert_same_rows(jobs.archive_member_listing(spark, data_dir), expected)


def test_header_check_requires_exact_match(spark, data_dir):
    expected = [
        (archive.path, member, position, expected_name, actual_name)
        for archive in read_reference_archives(data_dir)
        for member, header in archive.headers.items()
        for position, (expected_name, actual_name) in enumerate(
            zip_longest(DRUG_LINE_SCHEMA, header), start=1
        )
        if expected_name != actual_name
    ]
    assert_same_rows(jobs.archive_header_check(spark, data_dir), expected)


def test_extract_writes_csv_and_data_quality_reports(spark, data_dir, tmp_path):
    archives_in_range = [
        archive
        for archive in read_reference_archives(data_dir)
        if "2019Q4" <= archive.period <= "2020Q3"
    ]
    expected = [line for archive in archives_in_range for line in archive.matches()]
    assert_same_rows(
        jobs.adverse_event_archive_extract(
            spark, data_dir, output=str(tmp_path / "out")
        ),
        expected,
    )

    written_rows = []
    for part_file in tmp_path.glob("out/*/extract/*.csv"):
        header, *records = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == [*DRUG_LINE_SCHEMA, "report_period"]
        written_rows += records
    assert_same_rows(
        written_rows,
        [["" if value is None else str(value) for value in line] for line in expected],
    )

    store = Store(spark, tmp_path / "out")
    problems = [
        (archive.path, archive.status)
        for archive in archives_in_range
        if archive.status != "loaded"
    ]
    header_mismatches = {
        (archive.path, name)
        for archive in archives_in_range
        for name, header in archive.headers.items()
        if header != list(DRUG_LINE_SCHEMA)
    }
    assert_same_rows(store.latest("problems").drop("detail"), problems)
    assert_same_rows(
        store.latest("header_differences").select("file_path", "member").distinct(),
        header_mismatches,
    )


def test_every_line_is_loaded_or_rejected(spark, data_dir, tmp_path):
    archives = read_reference_archives(data_dir)
    store = Store(spark, tmp_path / "out")
    assert_same_rows(
        jobs.adverse_event_archive_load(spark, data_dir, output=store.path),
        map(ReferenceArchive.record, archives),
    )
    assert_same_rows(
        jobs.read_loaded_lines(store),
        [(*line, archive.path) for archive in archives for line in archive.lines],
    )
    assert_same_rows(
        jobs.read_rejected_lines(store),
        [line for archive in archives for line in archive.rejected],
    )
    assert list(tmp_path.glob("out/*/lines/outcome=loaded/report_period=2020Q1"))


def test_loads_each_archive_exactly_once_across_reruns_and_failures(
    spark, tmp_path, stopping_after
):
    store = Store(spark, tmp_path / "out")
    folder = tmp_path / "in box"

    def run_load():
        return jobs.adverse_event_archive_load(
            spark, "unused", folder=str(folder), output=store.path
        )

    write_files(folder, dict(list(EDGE_CASE_FILES.items())[:2]))
    run_load()
    write_files(folder, EDGE_CASE_FILES)
    with stopping_after("lines"):
        run_load()
    run_load()

    archives = read_reference_archives(write_inbox(tmp_path, EDGE_CASE_FILES))
    assert_same_rows(run_load(), map(ReferenceArchive.record, archives))
    assert_same_rows(
        jobs.read_loaded_lines(store).drop("file_path"),
        [line for archive in archives for line in archive.lines],
    )
    assert len(store.commits()) == 2


def test_downstream_jobs_read_loaded_data(spark, tmp_path):
    input_dir = write_inbox(tmp_path, EDGE_CASE_FILES)
    loaded_path = str(tmp_path / "loaded")
    write_tables(
        tmp_path,
        drug_reports=[{"caseid": 1, "primaryid": 10, "report_period": "2018Q1"}],
    )
    cases_df = adverse_event_case_series(
        spark, input_dir, loaded=loaded_path, output=str(tmp_path / "out")
    )
    assert_same_rows(cases_df, [(1, 11, 2, "2018Q1", True, None)])
    assert "1,11,2,2018Q1,true,\n" in "".join(
        part_file.read_text() for part_file in tmp_path.glob("out/*/cases_csv/*.csv")
    )
    assert not Store(spark, loaded_path).history("header_differences").isEmpty()
    extract_df = adverse_event_extract(spark, "unused", loaded=loaded_path)
    assert_same_rows(extract_df, jobs.adverse_event_archive_extract(spark, input_dir))


def test_watch_ingests_new_inbox_rows(spark, tmp_path):
    for num_files in (3, len(EDGE_CASE_FILES)):
        input_dir = write_inbox(
            tmp_path, dict(list(EDGE_CASE_FILES.items())[:num_files])
        )
        counts_df = stream_adverse_event_watch(
            spark, input_dir, batches=1, output=str(tmp_path / "out")
        )
        assert_same_rows(
            counts_df, reference_watchlist_counts(read_reference_archives(input_dir))
        )


def test_watch_counts_cases_across_batches(spark, data_dir):
    assert_same_rows(
        stream_adverse_event_watch(spark, data_dir),
        reference_watchlist_counts(read_reference_archives(data_dir)),
    )


def test_folder_watch_resumes_after_failure(spark, tmp_path, stopping_after):
    def run_watch():
        return stream_adverse_event_watch(
            spark, "unused", folder=str(tmp_path / "in"), output=str(tmp_path / "out")
        )

    write_files(tmp_path / "in", dict(list(EDGE_CASE_FILES.items())[:3]))
    run_watch()
    write_files(tmp_path / "in", dict(list(EDGE_CASE_FILES.items())[3:]))
    with stopping_after("extract"):
        run_watch()

    archives = read_reference_archives(write_inbox(tmp_path, EDGE_CASE_FILES))
    store = get_watch_store(spark, str(tmp_path / "out"))
    assert_same_rows(run_watch(), reference_watchlist_counts(archives))
    assert_same_rows(
        store.history("extract"),
        [line for archive in archives for line in archive.matches()],
    )
    assert store.history("problems").filter("problem = 'unreadable'").count() == 2
