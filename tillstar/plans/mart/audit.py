"""Audit reports on the rows a refresh published or rejected, read back from the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.screening import REASON_SEPARATOR
from tillstar.schemas import PRIMARY_KEYS
from tillstar.session import create_small_dataframe
from tillstar.sources.store import Store, quarantine_table_name


def compute_control_totals(store: Store) -> DataFrame:
    """Return row and distinct primary key counts per mart table, plus sales and quantity totals for fact tables."""
    snapshot = store.snapshot()

    def compute_table_totals(table: str, primary_key: list[str]) -> DataFrame:
        rows = snapshot.read(table)
        sums = {
            name: F.sum(name) if name in rows.columns else F.lit(None)
            for name in ("sales", "quantity")
        }
        return rows.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*primary_key).alias("key_count"),
            *[total.cast("long").alias(name) for name, total in sums.items()],
        )

    return reduce(
        DataFrame.union,
        [
            compute_table_totals(table, primary_key)
            for table, primary_key in PRIMARY_KEYS.items()
        ],
    )


def summarize_quarantine(store: Store) -> DataFrame:
    """Count rejected rows per table and reason. A row with multiple reasons is counted under each.

    A quarantined line is weighted by its ``copies`` count, except under ``overflow``: each duplicate loses a
    different promotion, and the quarantine table records only the one for the line's own order.
    """
    snapshot = store.snapshot()
    suffix = quarantine_table_name("")
    reasons = create_small_dataframe(
        store.spark, [], "table_name string, reason string, copies long"
    )
    for table in snapshot.tables:
        if table.endswith(suffix):
            rejected = snapshot.read(table)
            copies = (
                F.col("row.copies")
                if "copies" in rejected.select("row.*").columns
                else F.lit(1)
            )
            exploded_reason = F.explode(F.split("reason", REASON_SEPARATOR))
            reasons = reasons.union(
                rejected.select(
                    F.lit(table.removesuffix(suffix)), exploded_reason, copies
                )
            )
    row_weight = F.when(F.col("reason") == "overflow", 1).otherwise(F.col("copies"))
    return reasons.groupBy("table_name", "reason").agg(
        F.sum(row_weight).alias("row_count")
    )
