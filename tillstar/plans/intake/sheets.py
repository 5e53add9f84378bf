"""Read, audit and cast the transaction and product sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.conform import find_cell_errors, conform_schema, map_headers
from tillstar.operators.screening import ValidationResult
from tillstar.operators.skew import with_group_totals
from tillstar.schemas import (
    PRODUCT_HEADERS,
    TRANSACTION_HEADERS,
    TRANSACTION_SHEET_HEADERS,
    TRANSACTIONS,
)
from tillstar.session import materialize
from tillstar.sources.store import Store
from tillstar.sources.workbooks import SheetSpec, decode_sheets, scan_workbooks

TRANSACTION_SHEET = SheetSpec(
    "transaction", TRANSACTION_HEADERS, date_headers=["order_date"]
)
PRODUCT_SHEET = SheetSpec("product", PRODUCT_HEADERS, complete_rows_only=True)


def stage_sheet_cells(
    store: Store, workbooks: DataFrame, sheet: SheetSpec
) -> DataFrame:
    """Write one sheet's text cells to ``<sheet>_cells`` and return them. Invalid workbooks are quarantined."""
    table = f"{sheet.name}_cells"
    with store.change() as txn:
        txn.replace(table, scan_workbooks(workbooks, sheet))
    return store.read(table)


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return ``status``, ``data_rows`` (if valid) and ``copy_of`` (if a duplicate upload) per workbook and sheet."""
    hashed = workbooks.withColumn("digest", F.sha2("content", 256))
    sheets = materialize(
        decode_sheets(
            hashed, [TRANSACTION_SHEET, PRODUCT_SHEET], keep=["workbook_id", "digest"]
        )
        .groupBy("workbook_id", "digest", "sheet_name", "status")
        .agg(F.count("sheet_row").alias("data_rows"))
    )
    return with_group_totals(
        sheets, ["digest"], {"original": F.min("workbook_id")}
    ).select(
        "workbook_id",
        "sheet_name",
        "status",
        F.when(F.col("status") == "ok", F.col("data_rows")).alias("data_rows"),
        F.nullif("original", "workbook_id").alias("copy_of"),
    )


def conform_transactions(
    cells: DataFrame, headers: Mapping[str, str] = TRANSACTION_SHEET_HEADERS
) -> ValidationResult:
    """Rename and cast a table of transaction cells, keyed by ``row_id``, to the staging schema."""
    return conform_schema(map_headers(cells, headers, keep=["row_id"]), TRANSACTIONS)


def stage_transactions(store: Store, cells: DataFrame) -> DataFrame:
    """Write the conformed rows to ``transactions`` and return them. Invalid rows are quarantined with their cells."""
    with store.change() as txn:
        txn.replace("transactions", conform_transactions(cells))
    return store.read("transactions")


def find_transaction_cell_errors(
    cells: DataFrame, headers: Mapping[str, str] = TRANSACTION_SHEET_HEADERS
) -> DataFrame:
    """Return every cell that `conform_transactions` would reject, labeled with its original sheet header."""
    errors = find_cell_errors(
        map_headers(cells, headers, keep=["row_id"]), TRANSACTIONS, keep=["row_id"]
    )
    return errors.replace(
        {column: header for header, column in headers.items()}, subset="column_name"
    )
