"""Dashboard metrics, computed only from the warehouse replica of the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.operators.screening import any_null
from tillstar.operators.skew import KeyProfile, skew_safe_join
from tillstar.plans.reports.star import join_sku_dimension
from tillstar.schemas import LINE_AMOUNTS
from tillstar.sources.store import Snapshot

MONTH_KEY = ["date_year", "date_month"]


def build_dashboard(warehouse: Snapshot) -> DataFrame:
    """Aggregate the line fact table by month and brand, adding each month's overall order count and total.

    Dimension rows may be dropped during export. The affected lines are grouped under a null month or brand and
    counted in ``orphan_lines``, so the metrics still include every sale.
    """
    dates = warehouse.read("dim_date").select(
        F.col("date_id").alias("order_date"), "date_id", *MONTH_KEY
    )
    skus = warehouse.read("dim_sku").withColumn("listed_sku", F.col("sku_id"))
    fact = warehouse.read("sales_by_sku")
    profile = KeyProfile(fact, expected=[["order_date"], ["sku_id"]])
    fact_with_dates = skew_safe_join(fact, dates, ["order_date"], "left", profile)
    brand_metrics = join_sku_dimension(
        fact_with_dates, skus, "listed_sku", "sku_brand", how="left", profile=profile
    ).groupBy(*MONTH_KEY, "sku_brand")
    brand_metrics = brand_metrics.agg(
        F.count("*").alias("lines"),
        F.count_if(any_null(["date_id", "listed_sku"])).alias("orphan_lines"),
        F.count_distinct("order_id").alias("orders"),
        *[sum_or_zero(name).alias(name) for name in LINE_AMOUNTS],
    )
    month = F.struct(*MONTH_KEY).alias("month")
    monthly_orders = skew_safe_join(
        warehouse.read("total_by_order"), dates, ["order_date"], "left"
    ).groupBy(month)
    monthly_orders = monthly_orders.agg(
        F.count("*").alias("month_orders"), F.sum("total").alias("month_total")
    )
    return (
        brand_metrics.select("*", month)
        .join(monthly_orders, "month", "left")
        .drop("month")
        .fillna(0, monthly_orders.columns[1:])
    )
