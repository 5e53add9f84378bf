"""Streaming aggregations of order lines. Each line is counted once, even if it is redelivered or arrives late."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import sum_or_zero
from tillstar.operators.screening import any_null, validate_rows
from tillstar.plans.incremental.merging import (
    FOLDERS_PER_PART,
    add_up,
    append_by_month,
    append_new_deliveries,
    collect_distinct_months,
    upsert_months,
)
from tillstar.plans.mart.orders import (
    filter_positive_total,
    order_sums,
    with_order_figures,
)
from tillstar.plans.reports.star import join_sku_dimension
from tillstar.schemas import DIM_SKU, ORDER_KEY
from tillstar.sources.store import Transaction, Store, quarantine_table_name
from tillstar.streaming.running import write_to_store


def start_order_totals(
    store: Store, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each order's totals and implied promotion; read them with `order_totals`.

    The upsert is merge-on-read: each batch appends only its own partial sums to ``order_sums``, so a late line
    adds one row instead of rewriting its month partition. The small appends are compacted periodically.
    """

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        new_lines = append_new_deliveries(
            txn, "order_totals_lines", batch_df, "line_id", "loaded_at"
        )
        validated = validate_rows(new_lines, {"null_key": any_null(ORDER_KEY)})
        txn.append(quarantine_table_name("order_totals"), validated.rejected)
        append_by_month(txn, "order_sums", order_sums(validated.accepted), "order_date")
        txn.compact(
            "order_sums", partial(add_up, keys=ORDER_KEY), beyond=FOLDERS_PER_PART
        )

    return write_to_store(lines, store, "order_totals", upsert_batch, every)


def order_totals(store: Store) -> DataFrame:
    """Return one row per order processed by `start_order_totals`, as of its latest batch."""
    return with_order_figures(add_up(store.read("order_sums"), ORDER_KEY))


def start_daily_brand_sales(
    store: Store, lines: DataFrame, close_after_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains paid sales per day and brand (from ``dim_sku``) in ``daily_brand_sales``.

    Lines loaded more than ``close_after_days`` after their order date go to ``late_lines`` and ``late_sales`` instead.
    """
    group_keys = ["order_date", "sku_brand"]
    is_late = F.date_diff(F.to_date("loaded_at"), "order_date") > close_after_days

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        new_lines = append_new_deliveries(
            txn, "daily_brand_sales_lines", batch_df, "line_id", "loaded_at"
        )
        updates = (
            join_sku_dimension(
                new_lines, txn.read("dim_sku", DIM_SKU), "sku_brand", how="left"
            )
            .groupBy(*group_keys)
            .agg(
                F.count_if(~is_late).alias("lines"),
                sum_or_zero("sales", where=~is_late).alias("gross_sales"),
                F.count_if(is_late).alias("late_lines"),
                sum_or_zero("sales", where=is_late).alias("late_sales"),
            )
        )
        months = collect_distinct_months(new_lines, "order_date")
        upsert_months(
            txn,
            "daily_brand_sales",
            updates,
            "order_date",
            months,
            partial(add_up, keys=group_keys),
        )

    paid_lines = filter_positive_total(lines, "order_date").select(
        "line_id", "order_date", "sku_id", "sales", "loaded_at"
    )
    return write_to_store(paid_lines, store, "daily_brand_sales", upsert_batch, every)
