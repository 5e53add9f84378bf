from datetime import date

import pytest

from tests import building
from tests.comparing import assert_same_rows, connect, collect_sorted_rows
from tillstar.plans.intake.queries import (
    scan_workbook_products,
    scan_workbook_transactions,
    workbook_intake_audit,
)
from tillstar.plans.intake.sql import CONFORM_TRANSACTIONS
from tillstar.plans.mart import queries, uploads
from tillstar.plans.mart.audit import compute_control_totals
from tillstar.plans.mart.sql import (
    DIM_DATE_LOAD,
    DIM_SKU_LOAD,
    SALES_LOAD_GATE,
    build_line_fact_sql,
    build_order_fact_sql,
)
from tillstar.schemas import PRODUCT_HEADERS, TRANSACTION_HEADERS
from tillstar.sources.store import Store, quarantine_table_name

RUN_DATE = date(2024, 6, 15)


def collect_tables(store: Store) -> dict[str, list[tuple]]:
    return {
        table: collect_sorted_rows(store.read(table).selectExpr("to_json(struct(*))"))
        for table in store.snapshot().tables
    }


def test_refresh_from_workbooks_loads_all_mart_tables(spark, store):
    def build_sheet(sku: str, sales: object) -> list:
        return [
            list(TRANSACTION_HEADERS),
            [1001, "ann", 45356, sku, sales, 2, 0, 270, 40, 310],
        ]

    product_sheet = [
        list(PRODUCT_HEADERS),
        ["s1", "cable", "Acme", 7],
        ["s2", "case", "Acme", 8],
    ]
    workbooks = building.uploads(
        spark,
        building.workbook(
            {"transaction": build_sheet("s1", 100), "product": product_sheet}
        ),
        building.workbook(
            {"transaction": [*build_sheet("s2", 199.5), build_sheet("s2", "free")[1]]}
        ),
        b"not a workbook",
    )
    uploads.refresh_from_workbooks(store, workbooks, RUN_DATE)

    assert collect_sorted_rows(compute_control_totals(store)) == [
        ("dim_date", 731, 731, None, None),
        ("dim_sku", 2, 2, None, None),
        ("sales_by_sku", 2, 2, 240, 4),
        ("total_by_order", 1, 1, 300, 4),
    ]
    rejected_sheets = collect_sorted_rows(
        store.read(quarantine_table_name("workbooks")),
        "row.workbook_id",
        "row.sheet_name",
        "reason",
    )
    assert rejected_sheets == [
        (2, "product", "no_sheet"),
        (3, "product", "unreadable"),
        (3, "transaction", "unreadable"),
    ]
    rejected_rows = collect_sorted_rows(
        store.read(quarantine_table_name("transactions")), "row.sales", "reason"
    )
    assert rejected_rows == [("free", "sales: not_a_number")]
    assert store.unused_folders() == []


@pytest.fixture(scope="module")
def mart_in_sql(spark, small_dir):
    """Return a DuckDB connection with the four mart tables built in SQL from the uploaded workbook cells."""
    connection = connect(small_dir)
    connection.register(
        "sheet_cells", scan_workbook_transactions(spark, small_dir).toArrow()
    )
    connection.register(
        "sheet_products", scan_workbook_products(spark, small_dir).toArrow()
    )
    staging_queries = {
        "transaction_sheet": """
            SELECT workbook_id * 2000000 + sheet_row AS row_id,
                   * RENAME (customer_id AS customer, return_q AS returned_quantity) FROM sheet_cells""",
        "product_sheet": "SELECT * RENAME (sku_brand AS brand), 'any' AS category FROM sheet_products",
        "order_lines": f"SELECT * RENAME (row_id AS line_id) FROM ({CONFORM_TRANSACTIONS})",
    }
    for name, query in staging_queries.items():
        connection.execute(f"DROP VIEW {name}")
        connection.execute(f"CREATE TABLE {name} AS {query}")
    mart_queries = {
        "dim_date": DIM_DATE_LOAD,
        "dim_sku": DIM_SKU_LOAD,
        "sales_by_sku": build_line_fact_sql("order_lines", "dim_date", "dim_sku"),
        "total_by_order": build_order_fact_sql("order_lines", "dim_date"),
    }
    for name, query in mart_queries.items():
        connection.execute(f"CREATE TABLE {name} AS {query}")
    return connection


def test_refresh_mart_matches_sql_reference(spark, small_dir, mart_in_sql):
    expected = mart_in_sql.sql("""
        SELECT 'sales_by_sku', count(*), sum(sales), sum(quantity) FROM sales_by_sku
        UNION ALL SELECT 'total_by_order', count(*), sum(sales), sum(quantity) FROM total_by_order
        UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
        UNION ALL SELECT 'dim_sku', count(*), NULL, NULL FROM dim_sku""")
    assert_same_rows(queries.refresh_mart(spark, small_dir), expected.fetchall())


def test_strict_refresh_reports_blocking_violation_counts(
    spark, small_dir, mart_in_sql
):
    def count_rows(table: str) -> int:
        return mart_in_sql.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]

    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.refresh_mart_strict(spark, small_dir))
    }
    checks_sql = SALES_LOAD_GATE.replace("stored_dates", "dim_date").replace(
        "stored_skus", "dim_sku"
    )
    assert len(report) == 14
    assert all(
        report[table, check] == (violations, False, 0)
        for table, check, violations, _ in mart_in_sql.sql(checks_sql).fetchall()
    )
    assert report["staging", "bad_cell"] == (
        count_rows("sheet_cells") - count_rows("order_lines"),
        False,
        None,
    )
    rejected_sheets = workbook_intake_audit(spark, small_dir).filter("status <> 'ok'")
    assert report["workbooks", "unusable_sheet"] == (
        rejected_sheets.count(),
        False,
        None,
    )
    assert report["dim_sku", "too_long"][2] == count_rows("stored_skus")
