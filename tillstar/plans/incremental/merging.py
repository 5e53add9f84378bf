"""Shared steps for incremental jobs: deduplicating redelivered rows and upserting by month.

Both leave month partitions unchanged unless the load affects them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.operators.skew import KeyProfile, skew_safe_join
from tillstar.sources.store import Transaction

# Compact a partition's small streaming appends once there are more than this many.
FOLDERS_PER_PART = 16


def collect_distinct_months(rows: DataFrame, date_col: str) -> list[str]:
    """Collect the distinct months of a date or timestamp column. The result is small: one value per month."""
    return [
        month
        for (month,) in rows.select(_month_partition(date_col)).distinct().collect()
    ]


def append_new_deliveries(
    txn: Transaction, ledger_table: str, rows: DataFrame, id_col: str, arrival_col: str
) -> DataFrame:
    """Deduplicate ``rows``, append those not already in ``ledger_table``, and return the appended rows.

    A retried delivery duplicates the whole row, including its arrival time, so only ledger rows in the
    same arrival time range are scanned.
    """
    new_rows = rows
    profile = KeyProfile(rows, expected=[[arrival_col, id_col]])
    if txn.folders(ledger_table):
        txn.compact(ledger_table, beyond=FOLDERS_PER_PART)
        bounds = [agg_fn(arrival_col).cast("string") for agg_fn in (F.min, F.max)]
        months, min_arrival, max_arrival = rows.agg(
            F.collect_set(_month_partition(arrival_col)), *bounds
        ).first()
        existing = txn.read(ledger_table, parts=months).filter(
            F.col(arrival_col).between(F.lit(min_arrival), F.lit(max_arrival))
        )
        new_rows = skew_safe_join(
            rows, existing.select(id_col), [id_col], "left_anti", profile
        ).select(*rows.columns)
    return _append_merged(
        txn,
        ledger_table,
        new_rows,
        arrival_col,
        [id_col],
        lambda df: df.distinct(),
        profile,
    )


def upsert_months(
    txn: Transaction,
    table: str,
    updates: DataFrame,
    date_col: str,
    months: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = (),
) -> None:
    """Upsert ``updates`` into the given ``months`` of a table partitioned by the month of ``date_col``.

    ``merge`` receives the union of those partitions' existing rows and ``updates``, in the schema of ``updates``,
    and returns the replacement rows. Other partitions are not rewritten. If ``merge`` groups by columns that
    include ``date_col``, passing them as ``keys`` avoids one of the two shuffles.
    """
    existing = txn.read(table, updates.schema, months).select(*updates.columns)
    txn.clear(table, months)
    rows = existing.union(updates)
    if date_col in keys:
        _append_merged(txn, table, rows, date_col, keys, merge, KeyProfile(rows))
    else:
        append_by_month(txn, table, merge(rows), date_col)


def append_by_month(
    txn: Transaction, table: str, rows: DataFrame, date_col: str
) -> DataFrame:
    """Append ``rows`` to a table partitioned by the month of ``date_col``, and return them as read from storage."""
    return txn.append_parts(table, rows, _month_partition(date_col))


def add_up(
    rows: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates by ``keys``, taking the max of the ``greatest`` columns and summing the others."""
    aggregates = [
        (F.max if name in greatest else F.sum)(name).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates)


def _append_merged(
    txn: Transaction,
    table: str,
    rows: DataFrame,
    date_col: str,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    profile: KeyProfile,
) -> DataFrame:
    """Merge rows with the same ``date_col`` and ``keys``, then append as in `append_by_month`, in one shuffle.

    Range partitioning by time colocates matching rows and leaves each task few months to write. The partition
    count scales with the row count, so each is merged in memory. Rows with hot keys are merged separately, so
    that Spark can partially aggregate them before the shuffle.
    """
    range_cols = [date_col, *[name for name in keys if name != date_col]]
    salt_count = profile.salts(range_cols)
    tasks = profile.tasks(range_cols)
    unskewed = rows if salt_count is None else rows.filter(salt_count == 1)
    merged = merge(
        unskewed.repartitionByRange(tasks, *range_cols)
        if tasks
        else unskewed.repartitionByRange(*range_cols)
    )
    if salt_count is not None:
        merged = merged.union(merge(rows.filter(salt_count > 1)))
    return txn.append_parts(table, merged, _month_partition(date_col), clustered=True)


def _month_partition(date_col: str) -> Column:
    return month_start(F.to_date(date_col)).cast("string")
