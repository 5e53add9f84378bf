"""Sales tables updated incrementally from numbered loads of order lines.

Loads are idempotent and atomic: rerunning a committed load is a no-op, and a failed load leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.screening import any_null, alias_columns, validate_rows
from tillstar.plans.incremental.merging import (
    add_up,
    append_new_deliveries,
    collect_distinct_months,
    upsert_months,
)
from tillstar.plans.mart.orders import (
    filter_positive_total,
    order_aggregation_inputs,
    with_order_figures,
)
from tillstar.schemas import LINE_AMOUNTS, LINE_KEY, ORDER_AMOUNTS, ORDER_KEY
from tillstar.sources.store import Transaction, Store, quarantine_table_name


def merge_order_fact(store: Store, lines: DataFrame, load: int) -> None:
    """Merge a load into ``order_fact``, inserting new orders and updating those with late-arriving lines."""
    with store.change() as txn:
        if txn.claim_load("order_fact", load):
            restate_orders(txn, "order_fact", lines, load)


def restate_orders(txn: Transaction, table: str, lines: DataFrame, load: int) -> None:
    """Aggregate ``lines`` into an orders table, quarantining lines with a null in the order key.

    The table stores the sums and counts used to compute its means, so an order's earlier lines are never reread.
    """
    validated = validate_rows(lines, {"null_key": any_null(ORDER_KEY)})
    txn.append(quarantine_table_name(table), validated.rejected)

    def merge(partial_totals: DataFrame) -> DataFrame:
        return with_order_figures(
            add_up(partial_totals, ORDER_KEY, greatest=["last_load"])
        )

    updates = validated.accepted.select(
        *ORDER_KEY,
        *alias_columns(order_aggregation_inputs()),
        F.lit(load).alias("last_load"),
    )
    upsert_months(
        txn,
        table,
        updates,
        "order_date",
        collect_distinct_months(validated.accepted, "order_date"),
        merge,
        ORDER_KEY,
    )


def upsert_latest_lines(store: Store, lines: DataFrame, load: int) -> None:
    """Upsert the latest version of each line key into ``latest_lines``, and count its ``versions``."""
    value_cols = [*LINE_AMOUNTS, *ORDER_AMOUNTS, "line_id", "loaded_at"]

    def merge(versions: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*value_cols), F.struct("loaded_at", "line_id"))
        merged = versions.groupBy(*LINE_KEY).agg(
            latest.alias("newest"), F.sum("versions").alias("versions")
        )
        return merged.select(*LINE_KEY, "newest.*", "versions")

    validated = validate_rows(lines, {"null_key": any_null(LINE_KEY)})
    with store.change() as txn:
        if not txn.claim_load("latest_lines", load):
            return
        txn.append(quarantine_table_name("latest_lines"), validated.rejected)
        new_lines = append_new_deliveries(
            txn, "line_versions", validated.accepted, "line_id", "loaded_at"
        )
        updates = new_lines.select(*LINE_KEY, *value_cols, F.lit(1).alias("versions"))
        upsert_months(
            txn,
            "latest_lines",
            updates,
            "order_date",
            collect_distinct_months(new_lines, "order_date"),
            merge,
            LINE_KEY,
        )


def refresh_daily_sku_sales(store: Store, lines: DataFrame, load: int) -> None:
    """Aggregate paid lines into ``daily_sku_sales``, setting ``written_by`` to ``load`` in every rewritten month."""
    keys = ["order_date", "sku_id"]
    paid_lines = filter_positive_total(lines, *keys)
    measures = {
        "lines": F.lit(1),
        "gross_sales": "sales",
        "units": "quantity",
        "returned_units": "return_q",
    }
    updates = paid_lines.select(
        *keys,
        *[F.coalesce(value, F.lit(0)).alias(name) for name, value in measures.items()],
    )

    def merge(partial_totals: DataFrame) -> DataFrame:
        return add_up(partial_totals, keys).withColumn("written_by", F.lit(load))

    with store.change() as txn:
        if txn.claim_load("daily_sku_sales", load):
            upsert_months(
                txn,
                "daily_sku_sales",
                updates,
                "order_date",
                collect_distinct_months(paid_lines, "order_date"),
                merge,
            )
