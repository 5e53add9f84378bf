"""Parse cell values from a single .xlsx file. This is the per-file parser for `tillstar.sources.workbooks`."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that a corrupt archive, XML part or cell can raise.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def sheet_rows(
    content: bytes, sheets: Mapping[str, Sequence[str]], date_headers: Collection[str]
) -> Iterator[tuple]:
    """Yield ``(sheet, status, None, None)`` for each requested sheet, then ``(sheet, "ok", row, cells)`` per row."""
    try:
        workbook = _Workbook(content)
    except _CORRUPT_WORKBOOK_ERRORS:
        workbook = None
    for name, headers in sheets.items():
        try:
            status, rows = (
                workbook.table(name, headers, date_headers)
                if workbook
                else ("unreadable", [])
            )
        except _CORRUPT_WORKBOOK_ERRORS:
            status, rows = "unreadable", []
        yield name, status, None, None
        for row_number, cells in rows:
            yield name, status, row_number, cells


class _Workbook:
    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        if self.archive.testzip() is not None:
            raise zipfile.BadZipFile("a part fails its checksum")
        root = ElementTree.fromstring(self.archive.read("xl/workbook.xml"))
        self.namespace = root.tag.removesuffix("workbook")
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )

        parts_by_id, self.strings = {}, []
        for relationship in ElementTree.fromstring(
            self.archive.read("xl/_rels/workbook.xml.rels")
        ):
            part_path = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts_by_id[relationship.attrib["Id"]] = part_path
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                self.strings = [
                    self._text(item) for item in self._elements(part_path, "si")
                ]
        self.sheets = {
            sheet.get("name"): parts_by_id[relationship_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, relationship_id in sheet.items()
            if attribute.endswith("}id")
        }

    def table(
        self, name: str, headers: Sequence[str], date_headers: Collection[str]
    ) -> tuple[str, list]:
        """Return the sheet's status and rows. Cells are ordered by ``headers``, followed by any other headers."""
        if name not in self.sheets:
            return "no_sheet", []
        rows = self._rows(self.sheets[name])
        row_number, header_cells = next(rows, (1, {}))
        first_column_by_header = {
            header: column
            for column, header in sorted(header_cells.items(), reverse=True)
        }
        if row_number != 1 or any(
            header not in first_column_by_header for header in headers
        ):
            return "missing_header", []
        columns = [first_column_by_header[header] for header in headers]
        columns += [column for column in header_cells if column not in columns]
        date_columns = {
            first_column_by_header[header]
            for header in headers
            if header in date_headers
        }
        return "ok", [
            (
                row_number,
                [
                    self._show(cells.get(column), column in date_columns)
                    for column in columns
                ],
            )
            for row_number, cells in rows
        ]

    def _rows(self, part_path: str) -> Iterator[tuple[int, dict[int, str | Decimal]]]:
        """Yield each non-empty row's number and its values, keyed by column number.

        A row or cell without a reference is placed directly after the previous one.
        """
        row_number = 0
        for row in self._elements(part_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            for cell in row:
                column = (
                    _column_letters_to_number(cell.get("r", "").rstrip(digits))
                    or column + 1
                )
                value = self._value(cell)
                if value != "":
                    cells[column] = value
            if cells:
                yield row_number, cells

    def _elements(self, part_path: str, local_name: str) -> Iterator[Element]:
        tag = self.namespace + local_name
        with self.archive.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _text(self, item: Element) -> str:
        """Return the content of a plain or rich text item, excluding any phonetic hints."""
        text_tag = self.namespace + "t"
        phonetic_tag = self.namespace + "rPh"
        return "".join(
            node.text or ""
            for run in item
            if run.tag != phonetic_tag
            for node in run.iter(text_tag)
        )

    def _value(self, cell: Element) -> str | Decimal:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                self._text(item) for item in cell.findall(self.namespace + "is")
            )
        raw_value = cell.findtext(self.namespace + "v")
        if not raw_value:
            return ""
        match cell_type:
            case "n":
                return Decimal(raw_value)
            case "s":
                return self.strings[int(raw_value)]
            case "e":
                return "#N/A"
            case "b":
                return "FALSE" if raw_value == "0" else "TRUE"
            case "d":
                return raw_value.partition("T")[0]
        return raw_value

    def _show(self, value: str | Decimal | None, is_date: bool) -> str | None:
        if not isinstance(value, Decimal):
            return value
        if is_date and (parsed_date := _serial_to_date(value, self.from_1904)):
            return parsed_date.isoformat()
        return format(value.normalize(), "f") if value else "0"


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _serial_to_date(serial: Decimal, from_1904: bool) -> date | None:
    """Convert an Excel serial number to a date, or return None if it is out of range.

    The 1900 date system includes the nonexistent 29 February 1900, which shifts serials from 60 onward by one day.
    """
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 31 if serial < 60 else 30)
    return (
        epoch + timedelta(int(serial))
        if 0 <= serial < (date.max - epoch).days + 1
        else None
    )
