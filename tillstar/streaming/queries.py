"""Run the streaming jobs on a folder of input tables by replaying historical data into a scratch store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.mart.queries import create_scratch_mart
from tillstar.plans.social.queries import SHOP_KEYWORD
from tillstar.schemas import (
    ORDER_KEY,
    ORDER_LINES,
    PRODUCT_SHEET,
    SEARCH_PAGES,
    WORKBOOKS,
)
from tillstar.sources.store import Store
from tillstar.sources.tables import read_table
from tillstar.streaming import held_lines, intake, sales
from tillstar.streaming.running import StreamHistory, replay

_STREAM_SOURCES = {
    "order_lines": (ORDER_LINES, "loaded_at"),
    "product_sheet": (PRODUCT_SHEET, "uploaded_at"),
    "workbooks": (WORKBOOKS, "uploaded_at"),
    "search_pages": (SEARCH_PAGES, "captured_at"),
}


def _read_history(spark: SparkSession, data_dir: str, table: str) -> StreamHistory:
    return StreamHistory(read_table(spark, data_dir, table), *_STREAM_SOURCES[table])


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions from every distinct workbook."""
    store = Store.scratch(spark, "stream")
    replay(
        partial(intake.start_workbook_intake, store),
        _read_history(spark, data_dir, "workbooks"),
    )
    return store.read("transactions")


def stream_sku_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU dimension after inserting each new SKU from its earliest valid row."""
    store = create_scratch_mart(spark, data_dir, "dim_sku")
    replay(
        partial(intake.start_sku_dimension, store),
        _read_history(spark, data_dir, "product_sheet"),
    )
    return store.read("dim_sku")


def stream_keyword_posts(
    spark: SparkSession, data_dir: str, keyword: str = SHOP_KEYWORD
) -> DataFrame:
    """Return the posts that mention ``keyword``, processing pages in capture order."""
    store = Store.scratch(spark, "stream")
    replay(
        partial(intake.start_keyword_posts, store, keyword=keyword),
        _read_history(spark, data_dir, "search_pages"),
    )
    return store.read("keyword_posts")


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's totals and promotion after all its lines have arrived."""
    store = Store.scratch(spark, "stream")
    replay(
        partial(sales.start_order_totals, store),
        _read_history(spark, data_dir, "order_lines"),
    )
    return sales.order_totals(store).select(
        *ORDER_KEY, "lines", "sales", "quantity", "total", "promotion"
    )


def stream_daily_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per brand. Lines that arrive after the seven-day cutoff are reported separately."""
    store = create_scratch_mart(spark, data_dir, "dim_sku")
    replay(
        partial(sales.start_daily_brand_sales, store),
        _read_history(spark, data_dir, "order_lines"),
    )
    return store.read("daily_brand_sales")


def stream_lines_await_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each line with an unknown SKU was released by a product row within 14 days or expired."""
    store = create_scratch_mart(spark, data_dir, "dim_sku")
    histories = [
        _read_history(spark, data_dir, table)
        for table in ("order_lines", "product_sheet")
    ]
    replay(partial(held_lines.start_lines_await_sku, store), *histories)
    held_lines.expire_pending_lines(store)
    return held_lines.get_line_outcomes(store)
