"""RFM, cohort and market basket reports. All reports use paid order lines, including duplicates."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index, month_start
from tillstar.functions.money import divide_truncated, sum_or_zero
from tillstar.operators.itemsets import (
    Baskets,
    frequent_itemsets,
    frequent_pairs,
    with_support,
)
from tillstar.operators.ranking import with_lower_counts
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.session import materialize


def customer_totals(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``gross_sales`` per customer from purchases before ``as_of``."""
    return (
        filter_positive_total(lines, "customer_id")
        .filter(F.col("order_date") < F.lit(as_of))
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            sum_or_zero("sales").alias("gross_sales"),
        )
    )


def customer_rfm(lines: DataFrame, as_of: date, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value by the fraction of customers ranked lower. Ties share a score."""
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("gross_sales"),
    }
    ranked = with_lower_counts(materialize(customer_totals(lines, as_of)), metrics)
    scores = {
        name: (divide_truncated(F.col(name) * num_buckets, F.col("all_rows")) + 1).cast(
            "int"
        )
        for name in metrics
    }
    return ranked.withColumns(scores).drop("all_rows")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first purchase month."""
    cohort_activity = (
        filter_positive_total(lines, "customer_id", "order_date")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("customers"), sum_or_zero("sales").alias("gross_sales"))
    )
    # Every customer is active in their first month, so the maximum monthly count equals the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        (F.col("customers") / cohort_size).alias("retention"),
        "gross_sales",
    )


def basket_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find SKU pairs that co-occur in orders, with lift and confidence in both directions."""
    baskets = Baskets.of(filter_positive_total(lines), "order_id", "sku_id")
    confidence_a, confidence_b = (
        F.col("baskets") / F.col(support_col)
        for support_col in ("support_1", "support_2")
    )
    return with_support(frequent_pairs(baskets, min_baskets), baskets.support).select(
        F.col("item_1").alias("sku_a"),
        F.col("item_2").alias("sku_b"),
        "baskets",
        confidence_a.alias("confidence_a"),
        confidence_b.alias("confidence_b"),
        (confidence_a * baskets.count / F.col("support_2")).alias("lift"),
    )


def frequent_bundles(
    lines: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(5, 10_000),
) -> DataFrame:
    """Find candidate bundles: SKU itemsets in at least ``min_baskets`` orders and ``min_share`` of all orders."""
    baskets = Baskets.of(filter_positive_total(lines), "order_id", "sku_id")
    itemsets = frequent_itemsets(
        baskets, max(min_baskets, math.ceil(min_share * baskets.count)), max_size
    )
    sku_cols = [F.get("items", i).alias(f"sku_{i + 1}") for i in range(max_size)]
    return itemsets.select(*sku_cols, F.size("items").alias("set_size"), "baskets")
