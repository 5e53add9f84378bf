"""Mart jobs that run on a directory of tables.

Jobs that write use a scratch store whose dimensions are seeded from the directory's ``stored_dates`` and
``stored_skus``, and return what they stored.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.mart import facts, gate, orders, spellings, uploads
from tillstar.plans.mart.audit import compute_control_totals, summarize_quarantine
from tillstar.schemas import LINE_AMOUNTS, LINE_KEY, MART_TABLES, SALES_BY_SKU
from tillstar.session import create_small_dataframe
from tillstar.sources.store import Store
from tillstar.sources.tables import read_table, read_tables, table_path

RUN_DATE = date(2024, 6, 15)
_DIMENSION_SOURCE_TABLES = {"dim_date": "stored_dates", "dim_sku": "stored_skus"}


def create_scratch_mart(
    spark: SparkSession, data_dir: str, *dimension_tables: str
) -> Store:
    """Create a scratch store seeded with the given dimension tables from ``data_dir``."""
    store = Store.scratch(spark, "mart")
    with store.change() as txn:
        for table in dimension_tables:
            txn.adopt(table, table_path(data_dir, _DIMENSION_SOURCE_TABLES[table]))
    return store


def order_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's implied promotion."""
    return orders.compute_order_promotion(read_table(spark, data_dir, "order_lines"))


def attach_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged line, paid or not, with its own order's full promotion."""
    return orders.attach_promotion(
        read_table(spark, data_dir, "order_lines"), match_date=True
    )


def sales_by_sku_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected line fact, matching on the full order key and deducting only the allocated promotion."""
    fact_df = facts.sales_by_sku(
        read_table(spark, data_dir, "order_lines"), match_date=True, deduct="allocated"
    )
    return fact_df.select("line_id", *SALES_BY_SKU.names)


def sales_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load of both facts and return its validation report."""
    store = create_scratch_mart(spark, data_dir, "dim_date", "dim_sku")
    return gate.load_facts_if_valid(store, read_table(spark, data_dir, "order_lines"))


def refresh_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the mart from the uploaded workbooks and return control totals for its four tables."""
    store = create_scratch_mart(spark, data_dir, "dim_date", "dim_sku")
    uploads.refresh_from_workbooks(
        store, read_table(spark, data_dir, "workbooks"), run_date, allow_empty=True
    )
    return compute_control_totals(store).drop("key_count")


def refresh_mart_strict(
    spark: SparkSession,
    data_dir: str,
    bounds: tuple[date, date] = (date(2024, 1, 1), date(2025, 12, 31)),
) -> DataFrame:
    """Run an all-or-nothing refresh from the uploaded workbooks and return its check results and final row counts."""
    store = create_scratch_mart(spark, data_dir, "dim_date", "dim_sku")
    try:
        check_results = uploads.refresh_strict(
            store, read_table(spark, data_dir, "workbooks"), bounds=bounds
        )
    except uploads.LoadValidationError as error:
        check_results = error.findings
    published = not any(result.bad_rows for result in check_results)
    row_counts = {
        table: store.read(table, schema).count()
        for table, schema in MART_TABLES.items()
    }
    report = [
        (*result, published, row_counts.get(result.table_name))
        for result in check_results
    ]
    return create_small_dataframe(
        spark,
        report,
        f"{gate.CHECK_RESULT_SCHEMA}, published boolean, stored_rows long",
    )


def sales_load_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales with case- and accent-insensitive ids, and return the line fact with each dimension SKU id."""
    store = create_scratch_mart(spark, data_dir, "dim_date", "dim_sku")
    spellings.load_sales(
        store, *read_tables(spark, data_dir, "order_lines", "product_sheet")
    )
    return store.read("sales_by_sku").select(
        *LINE_KEY, "dim_sku_id", *LINE_AMOUNTS, "promotion"
    )
