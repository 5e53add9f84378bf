"""Builders for small test inputs. All names, orders and posts are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import (
    DIM_SKU,
    ORDER_LINES,
    PRODUCT_SHEET,
    WORKBOOKS,
    strip_varchar_lengths,
)
from tillstar.session import create_small_dataframe

DAY = date(2024, 3, 5)
DEFAULT_TIMESTAMP = datetime(2024, 3, 6, 12)
SIGHTINGS_SCHEMA = "sighting_id long, caption string, influencer string, created string, captured_at timestamp_ntz"

_DEFAULT_ORDER_LINE = dict(
    zip(
        ORDER_LINES.names,
        (0, "A", "ann", DAY, "s1", 100, 1, 0, 90, 0, 90, DEFAULT_TIMESTAMP),
    )
)
_DEFAULT_PRODUCT = dict(
    zip(
        PRODUCT_SHEET.names,
        (0, "s1", "cable", "Acme", "i1", "cables", DEFAULT_TIMESTAMP),
    )
)


def lines(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one order line per mapping, overriding the default column values. IDs start at 1."""
    rows = [
        (_DEFAULT_ORDER_LINE | {"line_id": line_id} | override).values()
        for line_id, override in enumerate(overrides, 1)
    ]
    return create_small_dataframe(spark, rows, ORDER_LINES)


def products(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one product row per mapping, overriding the fully populated defaults. IDs start at 1."""
    rows = [
        (_DEFAULT_PRODUCT | {"row_id": row_id} | override).values()
        for row_id, override in enumerate(overrides, 1)
    ]
    return create_small_dataframe(spark, rows, PRODUCT_SHEET)


def skus(spark: SparkSession, *ids: str) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(sku, "cable", "Acme", "i1") for sku in ids],
        strip_varchar_lengths(DIM_SKU),
    )


def uploads(spark: SparkSession, *contents: bytes) -> DataFrame:
    return create_small_dataframe(
        spark,
        [
            (n, f"{n}.xlsx", DEFAULT_TIMESTAMP, content)
            for n, content in enumerate(contents, 1)
        ],
        WORKBOOKS,
    )


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    shared_strings: str = "",
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx file in memory.

    Each sheet is either rows of strings, numbers and None, or raw row XML. ``shared_strings`` is also raw XML.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    relationships = [
        f'<Relationship Id="strings" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:

        def write_entry(name: str, text: str) -> None:
            archive.writestr(zipfile.ZipInfo(name), text)

        for index, rows in enumerate(sheets.values()):
            relationships.append(
                f'<Relationship Id="r{index}" Type="{rels_ns}/worksheet" Target="tabs/{9 - index}.xml"/>'
            )
            body = rows if isinstance(rows, str) else _sheet_xml(rows)
            write_entry(
                f"xl/tabs/{9 - index}.xml",
                f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>",
            )
        write_entry("xl/strings.xml", f"<sst {main_xmlns}>{shared_strings}</sst>")
        write_entry(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        properties = f'<workbookPr date1904="{int(from_1904)}"/>'
        write_entry(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}<sheets>{sheet_entries}</sheets></workbook>',
        )
    return buffer.getvalue()


def _sheet_xml(rows: Sequence[Sequence]) -> str:
    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        return "".join(
            render_cell(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
        )

    return "".join(
        f'<row r="{row_number}">{render_row(row_number, values)}</row>'
        for row_number, values in enumerate(rows, 1)
    )
