"""Helpers for building test ZIP archives, Excel workbooks and inbox tables."""

import datetime
import io
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

from tests.support import write_tables

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: bool = False
) -> bytes:
    """Build an XLSX file. Each sheet is either a sequence of rows (``None`` omits a cell) or raw row XML."""
    shared_string_items = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_string_items.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_string_items) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    members = {}
    sheets_xml = ""
    relationships_xml = ""
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*item) for item in enumerate(rows, start=1))
        )
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        members[f"xl/{part}"] = (
            f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="rId{index}"/>'
        relationships_xml += f'<Relationship Id="rId{index}" Target="{"/xl/" if index % 2 else ""}{part}"/>'
    namespaces = f'xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"'
    members["xl/workbook.xml"] = (
        f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>"
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    if shared_string_items:
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SHEET_NAMESPACE}">{"".join(shared_string_items)}</sst>'
        )
    return make_zip(members)


def make_inbox_rows(
    files: Mapping[str, str | bytes], arrival_hours: Mapping[str, int] | None = None
) -> list[dict]:
    """Build inbox table rows. ``arrival_hours`` maps paths to ``received_at`` offsets in hours (default 0)."""
    base_time = datetime.datetime(2021, 2, 1, tzinfo=datetime.UTC)
    return [
        {
            "file_path": path,
            "received_at": base_time
            + datetime.timedelta(hours=(arrival_hours or {}).get(path, 0)),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for path, content in files.items()
    ]


def write_inbox(folder: Path, files: Mapping[str, str | bytes]) -> str:
    return write_tables(folder, inbox_files=make_inbox_rows(files))


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write the files under ``folder`` and return its path."""
    for row in make_inbox_rows(files):
        path = folder / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    return str(folder)
