"""Order aggregates and implied promotions.

The source sheets record line prices and the amount paid, but not the discount. An order's promotion is
therefore derived as its summed sales plus its shipping fee minus its total. The shipping fee and total are
repeated on every line and are sometimes inconsistent, so they are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import exact_mean, round_to_bigint
from tillstar.operators.screening import any_null, alias_columns
from tillstar.operators.skew import KeyProfile, skew_safe_join, with_group_totals
from tillstar.schemas import LINE_AMOUNTS, ORDER_AMOUNTS, ORDER_KEY

# The order key without the date. Orders that differ only by date share this key.
ORDER_CUSTOMER_KEY = ["order_id", "customer_id"]


def is_paid() -> Column:
    """Return whether the total is positive. Cancelled orders remain in the sheet with a total of 0."""
    return F.col("total") > 0


def filter_positive_total(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Return the paid lines that have no nulls in ``required_cols``."""
    return lines.filter(is_paid() & ~any_null(required_cols))


def order_aggregation_inputs() -> dict[str, Column]:
    """Return the per-line inputs to the sums and counts from which all order metrics are derived."""
    exprs = {
        "lines": F.lit(1),
        **{name: F.col(name) for name in LINE_AMOUNTS},
        **{f"{name}_sum": F.col(name) for name in ORDER_AMOUNTS},
        **{f"{name}_count": F.col(name).isNotNull() for name in ORDER_AMOUNTS},
    }
    return {name: expr.cast("long") for name, expr in exprs.items()}


def order_sums(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Sum `order_aggregation_inputs` and compute any ``extra_aggs`` per order, including orders with null keys."""
    sums = {name: F.sum(expr) for name, expr in order_aggregation_inputs().items()}
    return lines.groupBy(*ORDER_KEY).agg(*alias_columns(sums | extra_aggs))


def order_mean(amount_col: str) -> Column:
    """Return the mean of an order-level amount in `order_sums`, to four decimal places."""
    return exact_mean(F.col(f"{amount_col}_sum"), F.col(f"{amount_col}_count"))


def implied_promotion(sales_col: str = "sales") -> Column:
    """Return the promotion for an `order_sums` row in whole units. May be negative; null if any input is null."""
    return round_to_bigint(
        F.col(sales_col) + order_mean("shipping_fee") - order_mean("total")
    )


def with_order_figures(sums_df: DataFrame) -> DataFrame:
    """Add ``net_sales``, ``shipping_fee``, ``total`` and ``promotion`` in whole units to `order_sums`."""
    means = {
        name: round_to_bigint(order_mean(name)).cast("int") for name in ORDER_AMOUNTS
    }
    return sums_df.withColumns(means | {"promotion": implied_promotion()})


def order_totals(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per order with its summed line amounts, averaged order amounts and promotion."""
    return with_order_figures(order_sums(lines, **extra_aggs))


def compute_order_promotion(lines: DataFrame) -> DataFrame:
    """Return each order's line count and implied promotion, which is sales plus shipping for a cancelled order."""
    return order_sums(lines).select(
        *ORDER_KEY, "lines", implied_promotion().alias("promotion")
    )


def attach_promotion(
    lines: DataFrame, match_date: bool = False, profile: KeyProfile | None = None
) -> DataFrame:
    """Add the order's full ``promotion`` to each line, or null if any order key column is null.

    By default the join key is only order id and customer, so a line is duplicated for each matching order.
    With ``match_date`` a line matches only its own order.
    """
    if match_date:
        totals = {"order_sales": F.sum("sales")}
        for name in ("shipping_fee", "total"):
            totals |= {f"{name}_sum": F.sum(name), f"{name}_count": F.count(name)}
        promotion = F.when(~any_null(ORDER_KEY), implied_promotion("order_sales"))
        return (
            with_group_totals(lines, ORDER_KEY, totals, profile)
            .withColumn("promotion", promotion)
            .drop(*totals)
        )

    promotions = compute_order_promotion(lines).select(*ORDER_CUSTOMER_KEY, "promotion")
    has_date = F.col("order_date").isNotNull()
    joined_df = skew_safe_join(
        lines.filter(has_date), promotions, ORDER_CUSTOMER_KEY, "left", profile
    )
    return joined_df.unionByName(
        lines.filter(~has_date), allowMissingColumns=True
    ).select(*lines.columns, "promotion")


def allocate_evenly(
    df: DataFrame,
    amount_col: str,
    keys: Sequence[str],
    weight_col: str | None = None,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add ``shares``, the size of the row's group, and ``share``, ``amount_col`` divided by that size.

    If ``weight_col`` is given, the group size is the sum of that column instead of the row count.
    """
    size = F.sum(weight_col) if weight_col else F.count("*")
    return with_group_totals(df, keys, {"shares": size}, profile).withColumn(
        "share", F.col(amount_col) / F.col("shares")
    )
