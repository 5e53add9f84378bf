"""Snapshot-based change data capture (CDC): diff two versions of a keyed table and apply the changes to a replica."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed primary key, with its ``change_type`` and ``old_``/``new_`` value columns.

    The change type is insert, delete or update. Values are compared with null-safe equality.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before, after = F.col("_old"), F.col("_new")
    joined_df = old_df.select(*keys, F.struct(*value_cols).alias("_old")).join(
        new_df.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    diff_cols = [
        F.col(f"_{side}")[name].alias(f"{side}_{name}")
        for name in value_cols
        for side in ("old", "new")
    ]
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys, change_type.alias("change_type"), *diff_cols
    )


def apply_changes(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from `compute_changes` to ``df``. The operation is idempotent."""
    upserts_df = changes_df.filter(F.col("change_type") != "delete")
    unchanged_df = df.join(changes_df.select(*keys), list(keys), "left_anti").select(
        *df.columns
    )
    return unchanged_df.union(
        upserts_df.select(
            *[name if name in keys else f"new_{name}" for name in df.columns]
        )
    )
