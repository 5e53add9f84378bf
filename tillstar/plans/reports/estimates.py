"""Approximate metrics based on sketches: fixed-size, mergeable summaries that avoid shuffling every value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.money import sum_or_zero
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.plans.reports.star import join_sku_dimension
from tillstar.schemas import ORDER_KEY
from tillstar.sources.store import Store

# 2**13 registers: about 8 KiB per sketch and a standard error of 1.2%.
HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of top-k counters. Keeps the count error below 0.05% of the total row count.
MAX_TRACKED_SKUS = 10_000


def store_customer_sketches(store: Store, lines: DataFrame, skus: DataFrame) -> None:
    """Overwrite ``customer_sketches`` with a paid line count and customer HyperLogLog sketch per brand and month."""
    paid_lines = filter_positive_total(lines, "customer_id", "order_date")
    # Hash the IDs first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LG_CONFIG_K)
    sketches = (
        join_sku_dimension(paid_lines, skus.dropna(subset="sku_brand"), "sku_brand")
        .groupBy("sku_brand", month_start("order_date").alias("order_month"))
        .agg(F.count("*").alias("lines"), customer_sketch.alias("buyers"))
    )
    with store.change() as change:
        change.replace("customer_sketches", sketches)


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per brand and month, plus a rollup row per brand with a null month."""
    return sketches.groupingSets(
        [["sku_brand", "order_month"], ["sku_brand"]], "sku_brand", "order_month"
    ).agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
    )


def estimate_order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of sales per paid order."""
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    monthly_quantiles = (
        filter_positive_total(lines, *ORDER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(sum_or_zero("sales").alias("value"))
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(F.count("*").alias("orders"), quantiles.alias("quantiles"))
    )
    percentile_cols = {
        f"p{percentile}": F.col("quantiles")[i]
        for i, percentile in enumerate(percentiles)
    }
    return monthly_quantiles.withColumns(percentile_cols).drop("quantiles")


def estimate_best_sellers(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the SKUs whose estimated share of each quarter's paid lines is at least ``min_share``.

    Given the sketch's error bound, the default returns every SKU with a share of at least 0.5% and none below 0.4%.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("sku_id"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(MAX_TRACKED_SKUS),
    )
    return (
        filter_positive_total(lines, "sku_id", "order_date")
        .groupBy(F.trunc("order_date", "quarter").alias("order_quarter"))
        .agg(top_k.alias("leaders"), F.count("*").alias("quarter_lines"))
        .select(
            "order_quarter",
            F.inline("leaders").alias("sku_id", "estimated_lines"),
            "quarter_lines",
        )
        .filter(F.col("estimated_lines") >= min_share * F.col("quarter_lines"))
    )
