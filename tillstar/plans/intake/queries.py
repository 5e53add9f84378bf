"""Ingestion jobs on a directory of tables. Any writes go to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.intake import sheets
from tillstar.sources.store import Store
from tillstar.sources.tables import read_table


def scan_workbook_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text cells of every uploaded transaction sheet, with staging column names."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return sheets.stage_sheet_cells(
        Store.scratch(spark, "intake"), workbooks, sheets.TRANSACTION_SHEET
    )


def scan_workbook_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows of every uploaded product sheet."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return sheets.stage_sheet_cells(
        Store.scratch(spark, "intake"), workbooks, sheets.PRODUCT_SHEET
    )


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded sheet's status and row count, and whether its file is a duplicate."""
    return sheets.audit_workbooks(read_table(spark, data_dir, "workbooks"))


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transaction rows, cast to the staging schema."""
    return sheets.stage_transactions(
        Store.scratch(spark, "intake"), read_table(spark, data_dir, "transaction_sheet")
    )


def transaction_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction cells that fail validation, each with its reason."""
    return sheets.find_transaction_cell_errors(
        read_table(spark, data_dir, "transaction_sheet")
    )
