import html
import io
import re
import zipfile
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests import building
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillstar.functions.cells import MISSING_MARKERS
from tillstar.plans.intake import queries, sheets
from tillstar.schemas import PRODUCT_HEADERS, TRANSACTION_HEADERS
from tillstar.sources.store import quarantine_table_name
from tillstar.sources.tables import read_table
from tillstar.sources.workbooks import SheetSpec, read_workbook_folder, scan_workbooks
from tillstar.sources.xlsx import sheet_rows

SHEET = SheetSpec("data", {"id": "id", "day": "day"}, date_headers=["day"])
HEADER = (
    '<row r="1"><c r="A1" t="str"><v>id</v></c><c r="AB1" t="str"><v>day</v></c></row>'
)


def decode(content: bytes) -> list[tuple]:
    return [row[1:] for row in sheet_rows(content, {"data": ["id", "day"]}, ["day"])]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>1001.0</v></c>", "1001"),
        ("<c><v>1.2345678901E10</v></c>", "12345678901"),
        ("<c><v>-1.50E-3</v></c>", "-0.0015"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ('<c t="s"><v>1</v></c>', " 007 ก"),
        ('<c t="inlineStr"><is><r><t>a</t></r><r><t>&amp;b</t></r></is></c>', "a&b"),
        ('<c t="e"><v>#DIV/0!</v></c>', "#N/A"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
    ],
)
def test_decodes_cell_values_as_text(cell, text):
    sst_xml = "<si><t/></si><si><r><rPr><b/></rPr><t> 007 </t></r><r><t>ก</t></r><rPh><t>hint</t></rPh></si>"
    assert decode(building.workbook({"data": f"{HEADER}<row>{cell}</row>"}, sst_xml))[
        1:
    ] == [("ok", 2, [text, None])]


@pytest.mark.parametrize(
    ("serial", "from_1904", "text"),
    [
        (45351.99, False, "2024-02-29"),
        (43889, True, "2024-02-29"),
        (59, False, "1900-02-28"),
        (61, False, "1900-03-01"),
        (20240229, False, "20240229"),
        (-1, False, "-1"),
    ],
)
def test_converts_excel_serial_dates(serial, from_1904, text):
    content = building.workbook(
        {"data": [["day", "id"], [serial, 45351]]}, from_1904=from_1904
    )
    assert decode(content)[1] == ("ok", 2, ["45351", text])


def test_invalid_workbooks_report_failure_reason():
    # The corruption in these workbooks is synthetic.
    valid_workbook = building.workbook({"data": [["id", "day"], ["first", 2]]})
    cases = {
        valid_workbook[:-30]: "unreadable",
        valid_workbook.replace(b"first", b"fir5t"): "unreadable",
        b"": "unreadable",
        building.workbook(
            {"data": f"{HEADER}<row><c><v>1</v></c></row><row>"}
        ): "unreadable",
        building.workbook({"Data": [["id", "day"]]}): "no_sheet",
        building.workbook({"data": [["id", "day "]]}): "missing_header",
        building.workbook({"data": [[], ["id", "day"]]}): "missing_header",
        building.workbook({"data": []}): "missing_header",
    }
    assert [decode(content) for content in cases] == [
        [(status, None, None)] for status in cases.values()
    ]


def test_scans_workbook_folder(spark, tmp_path):
    rows = [
        ["note", "id", "day", "id"],
        ["x", "a", 1, "z"],
        [],
        [None, "b", 1, "z"],
        ["x", "NA", ""],
        ["x", "c", "nan", "z"],
    ]
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "good.xlsx").write_bytes(
        building.workbook({"other": [], "data": rows})
    )
    (tmp_path / "bad.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "notes.txt").write_text("ignored")
    workbooks_df = read_workbook_folder(spark, str(tmp_path))

    result = scan_workbooks(workbooks_df, SHEET)
    expected = [(2, "a", "1900-01-01"), (4, "b", "1900-01-01"), (6, "c", None)]
    assert collect_sorted_rows(result.accepted, "sheet_row", "id", "day") == expected
    assert [
        (row.reason, row.row.file_name[-8:]) for row in result.rejected.collect()
    ] == [("unreadable", "bad.xlsx")]
    complete_rows_spec = SheetSpec("data", SHEET.headers, complete_rows_only=True)
    assert collect_sorted_rows(
        scan_workbooks(workbooks_df, complete_rows_spec).accepted, "id"
    ) == [("a",)]


def test_conform_quarantines_rejected_rows_and_requires_all_columns(
    spark, store, tiny_dir
):
    raw_df = read_table(spark, tiny_dir, "transaction_sheet")
    staged_df = sheets.stage_transactions(store, raw_df)
    rejected_df = store.read(quarantine_table_name("transactions")).select("row.*")
    assert_same_rows(
        rejected_df,
        raw_df.join(staged_df, "row_id", "left_anti").drop("uploaded_at").collect(),
    )
    with pytest.raises(ValueError, match="returned_quantity"):
        sheets.conform_transactions(raw_df.drop("returned_quantity"))


def read_with_regex(
    content: bytes, sheet_name: str, headers: list[str]
) -> tuple[str, dict[int, list]]:
    """Return a sheet's status and its cells by row number, as a reference independent of the library's reader."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {part: archive.read(part).decode() for part in archive.namelist()}
    sheet_match = re.search(
        f'<sheet name="{sheet_name}"[^>]* r:id="(.*?)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return "no_sheet", {}
    target = re.search(
        f'Id="{sheet_match[1]}"[^>]* Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )

    grid = {}
    for col, row, attrs, body in re.findall(
        r'<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target}"], re.DOTALL
    ):
        body = (
            shared_strings[int(re.sub(r"\D", "", body))] if 't="s"' in attrs else body
        )
        text = html.unescape(re.sub("<f>.*</f>|<[^>]*>", "", body))
        if "t=" not in attrs:
            is_date = grid[1].get(col) == "order_date"
            text = (
                str(epoch + timedelta(int(float(text))))
                if is_date
                else f"{float(text):f}".rstrip("0").rstrip(".")
            )
        if text:
            grid.setdefault(int(row), {})[col] = text
    header_row = grid.pop(1, {})
    if not set(headers) <= set(header_row.values()):
        return "missing_header", {}
    columns = [
        next(col for col in header_row if header_row[col] == header)
        for header in headers
    ] + list(header_row)
    return "ok", {
        row_number: [
            None if row.get(col, "") in MISSING_MARKERS else row[col] for col in columns
        ]
        for row_number, row in grid.items()
    }


def test_workbook_queries_match_reference_reader(spark, small_dir):
    uploads = pq.read_table(f"{small_dir}/workbooks.parquet").to_pylist()
    transactions, products, audit_rows = [], [], []
    for upload in uploads:
        workbook_id, content = upload["workbook_id"], upload["content"]
        original_id = min(
            other["workbook_id"] for other in uploads if other["content"] == content
        )
        for sheet_name, headers in (
            ("transaction", list(TRANSACTION_HEADERS)),
            ("product", list(PRODUCT_HEADERS)),
        ):
            status, rows = read_with_regex(content, sheet_name, headers)
            duplicate_of = original_id if original_id < workbook_id else None
            audit_rows.append(
                (
                    workbook_id,
                    sheet_name,
                    status,
                    len(rows) if status == "ok" else None,
                    duplicate_of,
                )
            )
            if sheet_name == "transaction":
                transactions += [
                    (workbook_id, row, *cells[:10])
                    for row, cells in rows.items()
                    if any(cells[:10])
                ]
            else:
                products += [
                    (workbook_id, row, *cells[:4])
                    for row, cells in rows.items()
                    if all(cells)
                ]

    assert_same_rows(queries.scan_workbook_transactions(spark, small_dir), transactions)
    assert_same_rows(queries.scan_workbook_products(spark, small_dir), products)
    assert_same_rows(queries.workbook_intake_audit(spark, small_dir), audit_rows)
