"""Data quality checks on staged order lines. Each check returns its violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.money import sum_or_zero
from tillstar.functions.text import is_ascii, lower, strip_accents
from tillstar.operators import keys
from tillstar.operators.screening import any_of, alias_columns
from tillstar.operators.skew import KeyProfile, with_group_totals
from tillstar.plans.mart.facts import get_dimension_keys
from tillstar.plans.mart.orders import filter_positive_total, is_paid, order_totals
from tillstar.schemas import LINE_KEY, ORDER_KEY
from tillstar.session import materialize

# Columns that should be consistent across an order's lines, keyed by the alias of their distinct count.
_ORDER_CONSISTENCY_COLUMNS = {
    "customers": "customer_id",
    "dates": "order_date",
    "net_sales_values": "net_sales",
    "shipping_values": "shipping_fee",
    "total_values": "total",
}


def find_line_key_violations(lines: DataFrame) -> DataFrame:
    """Find duplicate or partially null line keys. A ``line_ids`` count of 1 means a retry; more means a resent line."""
    return keys.find_primary_key_violations(
        lines, LINE_KEY, line_ids=F.count_distinct("line_id")
    )


def orphan_lines(lines: DataFrame, dates: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the distinct lines whose date or SKU has no matching dimension row."""
    child = lines.select("line_id", "order_id", "order_date", "sku_id")
    return keys.find_foreign_key_violations(
        child, get_dimension_keys(dates, skus)
    ).distinct()


def find_ambiguous_orders(lines: DataFrame) -> DataFrame:
    """Find order ids whose lines have conflicting customers, dates or order amounts.

    ``fans_out`` flags ids with the same customer on multiple dates, which multiplies their fact rows. Consistent
    lines are aggregated first, so the expensive distinct counts run only on the few ids with multiple variants.
    """
    keyed_lines = lines.dropna(subset="order_id")
    variants = keyed_lines.groupBy(
        "order_id", *_ORDER_CONSISTENCY_COLUMNS.values()
    ).agg(F.count("*").alias("lines"))
    variants = with_group_totals(
        variants, ["order_id"], {"variants": F.count("*")}, KeyProfile(keyed_lines)
    )

    counts = {
        name: F.count_distinct(column)
        for name, column in _ORDER_CONSISTENCY_COLUMNS.items()
    }
    customer_dates = F.count_distinct("customer_id", F.struct("order_date"))
    return (
        variants.filter(F.col("variants") > 1)
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("lines"),
            *alias_columns(counts),
            (customer_dates > counts["customers"]).alias("fans_out"),
        )
        .filter(F.col("fans_out") | any_of(F.col(name) > 1 for name in counts))
    )


def find_key_spelling_collisions(
    df: DataFrame, columns: Sequence[str] = ("order_id", "customer_id", "sku_id")
) -> DataFrame:
    """Find ids that collide under a case- and accent-insensitive collation, with the most frequent as ``preferred``."""
    ids = df.unpivot([], list(columns), "column_name", "spelling").dropna()
    id_counts = ids.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    spelling = F.col("spelling")
    ascii_ids = id_counts.filter(is_ascii(spelling)).withColumn(
        "folded", lower(spelling)
    )
    non_ascii_ids = id_counts.filter(~is_ascii(spelling)).withColumn(
        "folded", lower(strip_accents(spelling))
    )
    spellings = materialize(ascii_ids.union(non_ascii_ids))
    aggs = {
        "spellings": F.count("*"),
        "preferred": F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")),
    }
    grouped = with_group_totals(spellings, ["folded", "column_name"], aggs)
    return grouped.filter(F.col("spellings") > 1).select(
        "column_name", "spelling", "row_count", "preferred"
    )


def build_late_arrival_report(
    lines: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Report, per order date, the cumulative sales loaded within each of the ``horizons`` (in days).

    This shows the lookback window a refresh needs. Lines normally arrive the next day; anything after that is late.
    """
    delay = F.col("delay")
    arrivals = filter_positive_total(lines, "order_date").select(
        "line_id",
        "order_date",
        "sales",
        F.date_diff(F.to_date("loaded_at"), "order_date").alias("delay"),
    )
    return (
        arrivals.distinct()
        .groupBy("order_date")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(delay > 1).alias("late_lines"),
            *[
                sum_or_zero("sales", where=delay <= days).alias(f"sales_by_day_{days}")
                for days in horizons
            ],
            sum_or_zero("sales").alias("gross_sales"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def reconcile_facts(lines: DataFrame) -> DataFrame:
    """Reconcile monthly sales between the order and line fact tables.

    Line fact sales are lower because they exclude unpaid lines and deduct an order's promotion once per paid line.
    """
    orders = order_totals(
        lines.dropna(subset=ORDER_KEY),
        paid_lines=F.count_if(is_paid()),
        paid_sales=sum_or_zero("sales", is_paid()),
    )
    has_paid_lines = F.col("paid_lines") > 0
    monthly_totals = orders.groupBy(month_start("order_date").alias("order_month")).agg(
        sum_or_zero("sales").alias("gross_sales"),
        (sum_or_zero("sales") - F.sum("paid_sales")).alias("unpaid_sales"),
        sum_or_zero("promotion", where=has_paid_lines).alias("promotion"),
        sum_or_zero(
            F.col("promotion") * (F.col("paid_lines") - 1), where=has_paid_lines
        ).alias("excess_deduction"),
    )
    shortfall = F.col("unpaid_sales") + F.col("promotion") + F.col("excess_deduction")
    return monthly_totals.withColumn("line_sales", F.col("gross_sales") - shortfall)
