"""Read xlsx worksheets as typed tables, using each sheet's first row as its header."""

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched, islice
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.parsing import parse_as
from wardline.operators.frames import with_pushdown_barrier
from wardline.operators.joins import join_lookup
from wardline.scratch import materialize
from wardline.session import get_shuffle_partitions
from wardline.sources.inbox import BLOCK_RECORDS, decode_files, intact, portion
from wardline.sources.schemas import Schema

WORKBOOKS = "workbooks/*.xlsx"

_CELL = "struct<column_no bigint, text string, string_no bigint, numeric boolean>"
_BLOCK = (
    f"workbook string, sheet string, headings array<{_CELL}>, rows array<struct<sheet_row int, cells array<{_CELL}>>>, "
    "strings array<struct<string_no bigint, text string>>"
)
_SHEET = ("workbook", "sheet")
_TEXT_TYPES = ("string", "date")
# The xlsx escape sequence for control characters, such as _x000D_ for a carriage return.
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

_Cell = tuple[int, str | None, int | None, bool]


def parse_sheet_blocks(workbooks: DataFrame, sheets: Sequence[str] = ()) -> DataFrame:
    """Parse each workbook's named sheets (by default its first) into blocks of raw ``rows`` and shared ``strings``.

    A workbook that is unreadable or is missing a requested sheet produces rows with ``problem`` set instead.
    """
    decode = partial(_decode_workbook, list(dict.fromkeys(sheets)))
    return intact(
        decode_files(workbooks.select("file_path", "content"), decode, _BLOCK)
    )


class Sheets:
    """Reader for ``parse_sheet_blocks`` output. Headers are resolved first so that unused cells can be pruned."""

    def __init__(self, blocks: DataFrame):
        self._blocks = blocks
        self._strings = blocks.select("workbook", F.inline("strings"))
        cells = blocks.select(*_SHEET, F.explode("headings").alias("cell"))
        cells_by_sheet = self._with_shared_text(cells, "cell").groupBy(*_SHEET)
        headers = F.sort_array(F.collect_list(F.struct("cell.column_no", "cell.text")))
        self._headings = materialize(cells_by_sheet.agg(headers.alias("headings")))

    def rows(
        self,
        schema: Schema,
        header_aliases: Mapping[str, str],
        sheet: str | None = None,
    ) -> DataFrame:
        """Return one typed row per sheet row, with its ``file_path`` and ``sheet_row`` number.

        ``header_aliases`` maps column names to header names where they differ. Missing cells and text in numeric
        columns become null. Only selected cells are shuffled, and only string and date columns join to shared strings.
        """
        blocks = self._blocks.filter(F.col("sheet") == sheet) if sheet else self._blocks
        header_cells = (
            _find_struct_by_field(
                F.col("headings"), "text", F.lit(header_aliases.get(name, name))
            )
            for name in schema
        )
        layouts = self._headings.select(
            *_SHEET, F.array(*header_cells)["column_no"].alias("positions")
        )
        cell_names = [f"cell_{i}" for i in range(len(schema))]

        def select_cells(row: Column) -> Column:
            positions = {
                cell: F.col("positions")[i] for i, cell in enumerate(cell_names)
            }
            cells = (
                _find_struct_by_field(row["cells"], "column_no", position).alias(cell)
                for cell, position in positions.items()
            )
            return F.struct(row["sheet_row"].alias("sheet_row"), *cells)

        with_layouts = join_lookup(blocks.dropna(subset="rows"), layouts, _SHEET)
        pruned = with_layouts.withColumn("rows", F.transform("rows", select_cells))
        # Repartition so that a large workbook is not processed entirely by the task that decoded it.
        repartitioned = pruned.repartition(
            get_shuffle_partitions(blocks.sparkSession), "file_path", portion()
        )
        rows = repartitioned.select("file_path", "workbook", F.inline("rows"))
        values = []
        for cell, (name, data_type) in zip(cell_names, schema.items(), strict=True):
            if data_type in _TEXT_TYPES:
                rows = self._with_shared_text(rows, cell)
            values.append(_typed(F.col(cell), data_type).alias(name))
        return rows.select("file_path", "sheet_row", with_pushdown_barrier(values))

    def _with_shared_text(self, rows: DataFrame, cell: str) -> DataFrame:
        """Resolve the shared string references in the ``cell`` column to their text."""
        with_join_key = rows.withColumn("string_no", F.col(cell)["string_no"])
        joined = join_lookup(with_join_key, self._strings, ["workbook", "string_no"])
        resolved_cell = F.col(cell).withField(
            "text", F.coalesce(F.col(cell)["text"], "text")
        )
        return joined.withColumn(cell, resolved_cell).drop("string_no", "text")


def _find_struct_by_field(structs: Column, field: str, value: Column) -> Column:
    """Return the first struct in an array whose ``field`` equals ``value``, or null if there is none."""
    return F.get(structs, (F.array_position(structs[field], value) - 1).cast("int"))


def _typed(cell: Column, data_type: str) -> Column:
    text = (
        cell["text"]
        if data_type in _TEXT_TYPES
        else F.when(cell["numeric"], cell["text"])
    )
    value = parse_as(text, data_type)
    return (
        F.coalesce(value, _parse_excel_serial_date(text))
        if data_type == "date"
        else value
    )


def _parse_excel_serial_date(text: Column) -> Column:
    """Parse an Excel serial date, which is the number of days since 1899-12-30."""
    return F.date_add(
        F.lit("1899-12-30").cast("date"), parse_as(text, "double").try_cast("int")
    )


def _decode_workbook(wanted: list[str], content: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_paths = _get_sheet_paths(archive)
        if missing := [name for name in wanted if name not in sheet_paths]:
            yield from (
                {"problem": "missing_sheet", "detail": name} for name in missing
            )
            return
        # The same path may be delivered twice, so generate a unique join key for shared strings and headers.
        workbook_key = {"workbook": uuid.uuid4().hex}
        is_nonempty = bytearray()
        for block in batched(enumerate(_iter_shared_strings(archive)), BLOCK_RECORDS):
            is_nonempty.extend(text != "" for _, text in block)
            yield workbook_key | {"strings": block}
        for name in wanted or list(sheet_paths)[:1]:
            rows = _rows(archive, sheet_paths[name], is_nonempty)
            yield from (
                workbook_key | {"sheet": name, "headings": cells}
                for _, cells in islice(rows, 1)
            )
            for block in batched((row for row in rows if row[1]), BLOCK_RECORDS):
                yield workbook_key | {"sheet": name, "rows": block}


def _get_sheet_paths(archive: zipfile.ZipFile) -> dict[str, str]:
    """Map each sheet name to its path in the archive, in workbook order."""
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    members = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
            1:
        ]
        for rel in rels
    }
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    return {
        sheet.get("name"): members[rel_id]
        for sheet in sheets
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }


def _iter_shared_strings(archive: zipfile.ZipFile) -> Iterator[str]:
    member = "xl/sharedStrings.xml"
    if member in archive.namelist():
        yield from map(_extract_text, _iter_xml_elements(archive, member, "si"))


def _rows(
    archive: zipfile.ZipFile, member: str, is_nonempty: Sequence[int]
) -> Iterator[tuple[int, list[_Cell]]]:
    """Yield each row's number and non-empty cells. ``is_nonempty`` flags the shared strings that have a value."""
    row_number = 0
    for row in _iter_xml_elements(archive, member, "row"):
        row_number = int(row.get("r", row_number + 1))
        namespace = row.tag.removesuffix("row")
        cells, column = {}, 0
        for element in row.iter(namespace + "c"):
            column = _column_number(element.get("r", "")) or column + 1
            cell_type = element.get("t", "n")
            text = element.findtext(namespace + "v")
            if cell_type == "inlineStr":
                text = "".join(map(_extract_text, element.iter(namespace + "is")))
            if cell_type == "s" and text:
                if not 0 <= int(text) < len(is_nonempty):
                    raise IndexError(f"there is no shared string {text}")
                if is_nonempty[int(text)]:
                    cells[column] = (column, None, int(text), False)
            elif text:
                cells[column] = (column, text, None, cell_type == "n")
        yield row_number, list(cells.values())


def _iter_xml_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the given tag, clearing each after use."""
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text from a string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    text = "".join(
        run.findtext(namespace + "t", "") for run in (item, *item.iter(namespace + "r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for ``A7``, 27 for ``AA7`` and 0 for an empty address."""
    return reduce(
        lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1,
        address.rstrip("0123456789"),
        0,
    )
