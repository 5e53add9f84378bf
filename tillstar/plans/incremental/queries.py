"""Incremental jobs on a directory of tables. Each splits the history into loads and merges them into a scratch store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import build_period_filters
from tillstar.plans.incremental import posts, sales
from tillstar.schemas import TOTAL_BY_ORDER
from tillstar.sources.store import Store
from tillstar.sources.tables import read_table

JULY_CUTOFF = date(2024, 7, 1)
DECEMBER_CUTOFF = date(2024, 12, 1)


def run_incremental_loads(
    job: Callable[[Store, DataFrame, int], None],
    rows: DataFrame,
    arrival_col: str,
    *cutoffs: date,
) -> Store:
    """Split ``rows`` into loads by ``arrival_col`` at each cutoff, run ``job`` on each in order, and return the store."""
    store = Store.scratch(rows.sparkSession, "loads")
    for load, period_filter in enumerate(
        build_period_filters(arrival_col, cutoffs), start=1
    ):
        job(store, rows.filter(period_filter), load)
    return store


def order_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after three loads, with the last load that updated each order."""
    lines = read_table(spark, data_dir, "order_lines")
    store = run_incremental_loads(
        sales.merge_order_fact, lines, "loaded_at", JULY_CUTOFF, DECEMBER_CUTOFF
    )
    return store.read("order_fact").select(*TOTAL_BY_ORDER.names, "last_load")


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line after two loads."""
    store = run_incremental_loads(
        sales.upsert_latest_lines,
        read_table(spark, data_dir, "order_lines"),
        "loaded_at",
        JULY_CUTOFF,
    )
    return store.read("latest_lines")


def daily_sku_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily SKU summary after an initial load and one incremental refresh."""
    lines = read_table(spark, data_dir, "order_lines")
    return run_incremental_loads(
        sales.refresh_daily_sku_sales, lines, "loaded_at", DECEMBER_CUTOFF
    ).read("daily_sku_sales")


def post_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post archive after merging two scrapes."""
    store = run_incremental_loads(
        posts.merge_post_archive,
        read_table(spark, data_dir, "scraped_posts"),
        "captured_at",
        JULY_CUTOFF,
    )
    return store.read("post_archive").drop("last_sighting_id")
