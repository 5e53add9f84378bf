"""Warehouse replicas of fact tables, synced incrementally after each rebuild.

A replica is partitioned by the month of a date column in its key, so a sync rewrites only the changed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.operators.changes import apply_changes, compute_changes
from tillstar.plans.incremental.merging import append_by_month, collect_distinct_months
from tillstar.sources.store import Store


def initialize_replica(
    warehouse: Store, table: str, rows: DataFrame, day: str = "order_date"
) -> None:
    """Write ``rows`` to ``table`` partitioned by month, overwriting any existing replica."""
    with warehouse.change() as txn:
        txn.clear(table)
        append_by_month(txn, table, rows, day)


def sync_replica(
    warehouse: Store,
    table: str,
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    day: str = "order_date",
) -> DataFrame:
    """Sync a replica created by `initialize_replica` from ``old`` to ``new``, and return the stored changes.

    The changes are written to ``<table>_changes``. Both tables are committed atomically, so a failure leaves the
    previous replica intact.
    """
    with warehouse.change() as txn:
        if table not in txn.tables or not all(
            partition[-1].isdigit() for partition in txn.folders(table)
        ):
            raise LookupError(f"{table} is not a copy that is stored by month")
        txn.replace(f"{table}_changes", compute_changes(old, new, key))
        changes = txn.read(f"{table}_changes")
        changed_months = collect_distinct_months(changes, day)
        updated = apply_changes(txn.read(table, parts=changed_months), changes, key)
        txn.clear(table, changed_months)
        append_by_month(txn, table, updated, day)
    return changes
