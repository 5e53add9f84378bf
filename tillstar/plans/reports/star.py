"""Star schema joins from order lines or fact tables to the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import KeyProfile, skew_safe_join


def join_sku_dimension(
    df: DataFrame,
    skus: DataFrame,
    *attributes: str,
    how: str = "inner",
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add SKU attributes with a skew-safe join, as the dimension grows over time and best sellers are hot keys."""
    return skew_safe_join(
        df, skus.select("sku_id", *attributes), ["sku_id"], how, profile
    )


def join_date_dimension(
    df: DataFrame, dates: DataFrame, *attributes: str, profile: KeyProfile | None = None
) -> DataFrame:
    """Add date attributes, dropping rows whose ``order_date`` is not in the date dimension."""
    date_dim = dates.select(F.col("date_id").alias("order_date"), *attributes)
    return skew_safe_join(df, date_dim, ["order_date"], profile=profile)
