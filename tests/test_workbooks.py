"""Round-trip tests for Excel workbooks generated from known rows. All patient data is synthetic."""

import random

import numpy as np
import pytest

from tests.made_files import make_inbox_rows, write_files, workbook, write_inbox
from tests.support import assert_same_rows, day, write_tables
from wardline.plans.bmi import bmi_workbook_contact_pull, workbook_sheet_load
from wardline.sources import workbooks
from wardline.sources.store import Store

MEASUREMENT_HEADINGS = ["ID", "Age", "Height (cm)", "Weight (kg)"]
CONTACT_HEADINGS = ["ID", "PhoneNo", "Address"]


def numbers_only(row: list) -> list:
    return [None if isinstance(value, str) else value for value in row]


@pytest.fixture(scope="module")
def clinics():
    """Return measurement and contact rows keyed by workbook path. Patient IDs are reused across workbooks."""
    rng = random.Random(4)
    ids = [*range(12), None, "7"]
    measurement_values = (
        ids,
        [59, 60, 80, None, "old"],
        [100, 160.5, 0, None, ""],
        [29.996, 35, 120.25, None, "90"],
    )
    contact_values = (
        ids,
        ["007", " 555-0100 ", "", None],
        ["1 Elm St\nA & B <c>", "Ünï", None],
    )
    return {
        f"workbooks/clinic {i}.xlsx": [
            [[rng.choice(values) for values in columns] for _ in range(60)]
            + [[None] * len(columns)]
            for columns in (measurement_values, contact_values)
        ]
        for i in range(6)
    }


@pytest.fixture(scope="module")
def files(clinics):
    rng = random.Random(5)

    def shuffle_columns(rows):
        order = rng.sample(range(len(rows[0])), len(rows[0]))
        return [[row[column] for column in order] for row in rows]

    valid_files = {}
    for i, (path, (measurements, contacts)) in enumerate(clinics.items()):
        sheets = [
            ("HeightWeight", shuffle_columns([MEASUREMENT_HEADINGS, *measurements])),
            ("Contact Info", shuffle_columns([CONTACT_HEADINGS, *contacts])),
            ("Notes", [["ID"], [1]]),
        ]
        valid_files[path] = workbook(
            dict(rng.sample(sheets, 3)), shared_strings=i % 2 == 0
        )
    return valid_files | {
        "workbooks/cut.xlsx": valid_files["workbooks/clinic 0.xlsx"][:500],
        "workbooks/half.xlsx": workbook(
            {"Contact Info": [CONTACT_HEADINGS, [1, "x", "y"]]}
        ),
        "workbooks/torn.xlsx": workbook(
            {"HeightWeight": "<row><c>", "Contact Info": []}
        ),
    }


EXPECTED_ERRORS = [
    ("workbooks/cut.xlsx", "unreadable"),
    ("workbooks/half.xlsx", "missing_sheet"),
    ("workbooks/torn.xlsx", "unreadable"),
]


def test_sheet_columns_are_resolved_and_typed_by_header(
    spark, clinics, files, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbooks, "BLOCK_RECORDS", 25)
    expected = [
        (path, row_number, *numbers_only(row))
        for path, (measurements, _) in clinics.items()
        for row_number, row in enumerate(measurements, start=2)
        if set(row) - {None, ""}
    ]
    assert_same_rows(
        workbook_sheet_load(
            spark, write_inbox(tmp_path, files), output=str(tmp_path / "out")
        ),
        expected,
    )
    assert_same_rows(
        Store(spark, tmp_path / "out").latest("problems").drop("detail"),
        EXPECTED_ERRORS,
    )


def test_contacts_are_joined_within_each_workbook(spark, clinics, files, tmp_path):
    expected = set()
    for path, (measurements, contacts) in clinics.items():
        for patient_id, age, height, weight in map(numbers_only, measurements):
            if patient_id is None or not height or not weight:
                continue
            bmi, is_60_plus = (
                np.round(weight / (height / 100) ** 2, 2),
                (age or 0) >= 60,
            )
            expected |= {
                (path, f"Criteria_{cohort_number}", patient_id, phone or None, address)
                for cohort_number, in_cohort in enumerate(
                    [
                        bmi >= 30,
                        bmi >= 35,
                        bmi >= 30 and is_60_plus,
                        bmi >= 35 and is_60_plus,
                    ],
                    start=1,
                )
                for contact_id, phone, address in contacts
                if in_cohort and contact_id == patient_id
            }
    contacts_df = bmi_workbook_contact_pull(
        spark,
        "unused",
        folder=write_files(tmp_path / "in", files),
        output=str(tmp_path / "out"),
    )
    assert_same_rows(contacts_df, expected)
    assert_same_rows(
        Store(spark, tmp_path / "out").latest("problems").drop("detail"),
        EXPECTED_ERRORS,
    )


def test_sheet_names_headers_and_cutoffs_are_configurable(spark, tmp_path):
    sheets = {
        "Vitals": [["MRN", *MEASUREMENT_HEADINGS[1:]], [1, 50, 100, 26]],
        "Phones": [["MRN", "PhoneNo"], [1, 5550100]],
    }
    contacts_df = bmi_workbook_contact_pull(
        spark,
        write_inbox(tmp_path, {"a.xlsx": workbook(sheets)}),
        pattern="*.xlsx",
        measurement_sheet="Vitals",
        contact_sheet="Phones",
        headings={"patient_id": "MRN"},
        bmi_cutoff=25,
        age_cutoff=50,
    )
    assert_same_rows(
        contacts_df,
        [
            ("a.xlsx", cohort, 1, "5550100", None)
            for cohort in ("Criteria_1", "Criteria_3")
        ],
    )


def test_reads_first_sheet_with_rich_text_formulas_and_dates(spark, tmp_path):
    sheet_xml = """
        <row><c t="str"><v>note</v></c><c t="str"><v>size</v></c><c r="AB1" t="str"><v>seen</v></c></row>
        <row><c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is></c>
            <c><f>1+1</f><v>2</v></c><c r="AB2"><v>43831.5</v></c></row>
        <row r="9"><c r="B9" t="b"><v>1</v></c></row>
        <row><c r="ZZ10"><v>5</v></c></row>"""
    data_dir = write_inbox(
        tmp_path,
        {
            "workbooks/a.xlsx": workbook(
                {"Z": sheet_xml, "A": [["note"], ["other sheet"]]}
            )
        },
    )
    sheet_df = workbook_sheet_load(
        spark,
        data_dir,
        sheet=None,
        schema={"note": "string", "size": "int", "seen": "date"},
    )
    assert_same_rows(
        sheet_df.drop("file_path"),
        [
            (2, "a\rb", 2, day("2020-01-01")),
            (9, None, None, None),
            (10, None, None, None),
        ],
    )


def test_extra_contact_columns_can_be_included(spark, tmp_path):
    sheets = {
        "HeightWeight": [["ID", "Age", "Height (cm)", "Weight (kg)"], [1, 40, 100, 31]],
        "Contact Info": [
            ["ID", "PhoneNo", "Address", "Best Time", "Age"],
            [1, "555", "Main St", "noon", "forty"],
        ],
    }
    data_dir = write_inbox(tmp_path, {"workbooks/a.xlsx": workbook(sheets)})
    (row,) = bmi_workbook_contact_pull(
        spark, data_dir, extra_headings=["Best Time", "Age"]
    ).collect()
    assert (row.address, row.best_time, row.age_2) == ("Main St", "noon", "forty")


def test_decoder_emits_shared_strings_once_in_bounded_blocks():
    notes = [f"note {i}" for i in range(250)]
    blocks = list(
        workbooks._decode_workbook(
            [], workbook({"A": [[note] for note in notes]}, shared_strings=True)
        )
    )
    string_blocks = [block["strings"] for block in blocks if "strings" in block]
    assert [text for block in string_blocks for _, text in block] == notes
    assert max(map(len, string_blocks)) <= workbooks.BLOCK_RECORDS
    assert "note" not in str([block.get("rows") for block in blocks])


def test_workbooks_with_same_path_resolve_shared_strings_and_headers_independently(
    spark, tmp_path
):
    original = workbook(
        {"A": [["note", "size"], ["one", 1], [""]]}, shared_strings=True
    )
    updated = workbook({"A": [["size", "note"], [2, "two"]]}, shared_strings=True)
    # Synthetic workbook with a cell that references a missing shared string.
    corrupt = workbook({"A": '<row><c t="s"><v>3</v></c></row>'})
    rows = [
        row
        for content in (original, original, updated)
        for row in make_inbox_rows({"workbooks/a.xlsx": content})
    ]
    data_dir = write_tables(
        tmp_path, inbox_files=rows + make_inbox_rows({"workbooks/b.xlsx": corrupt})
    )
    schema = {"note": "string", "size": "int"}
    output_dir = str(tmp_path / "out")
    sheet_df = workbook_sheet_load(
        spark, data_dir, sheet=None, schema=schema, output=output_dir
    )
    assert_same_rows(
        sheet_df.drop("file_path"), [(2, "one", 1), (2, "one", 1), (2, "two", 2)]
    )
    assert_same_rows(
        Store(spark, output_dir).latest("problems").drop("detail"),
        [("workbooks/b.xlsx", "unreadable")],
    )
