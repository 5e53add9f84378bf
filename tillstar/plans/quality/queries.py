"""Run the data quality checks on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import keys
from tillstar.plans.quality import checks
from tillstar.schemas import LINE_KEY, ORDER_KEY
from tillstar.sources.tables import read_table, read_tables


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged line keys that are duplicated or partially null."""
    return checks.find_line_key_violations(read_table(spark, data_dir, "order_lines"))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged lines whose date or SKU has no matching dimension row."""
    return checks.orphan_lines(
        *read_tables(spark, data_dir, "order_lines", "stored_dates", "stored_skus")
    )


def exclude_seen_values(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Return lines loaded from ``since`` onward whose order id, customer and date are each absent from earlier loads.

    This shows the effect of a per-column insert guard on a populated table: it drops all returning customers' orders.
    """
    lines = read_table(spark, data_dir, "order_lines")
    is_prior_load = F.col("loaded_at") < F.lit(since)
    incoming = lines.filter(~is_prior_load).select("line_id", *LINE_KEY)
    return keys.exclude_seen_values(
        incoming, lines.filter(is_prior_load).dropna(subset=ORDER_KEY), ORDER_KEY
    )


def ambiguous_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids whose lines have conflicting customers, dates or order amounts."""
    return checks.find_ambiguous_orders(read_table(spark, data_dir, "order_lines"))


def key_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that differ only in case or accents, and suggest a canonical spelling for each."""
    return checks.find_key_spelling_collisions(
        read_table(spark, data_dir, "order_lines")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving sales by order date."""
    return checks.build_late_arrival_report(read_table(spark, data_dir, "order_lines"))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order-level sales with line-level sales by month."""
    return checks.reconcile_facts(read_table(spark, data_dir, "order_lines"))
