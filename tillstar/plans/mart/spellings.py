"""Load the mart with normalized ids, emulating a case- and accent-insensitive database collation.

Ids are normalized once, and the standard loads then run on the normalized ids. Each row also keeps its original
ids, encoded as short markers where they can be derived from the normalized ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import case_blind, is_ascii
from tillstar.operators.screening import ValidationResult, passthrough_columns
from tillstar.operators.skew import skew_safe_join
from tillstar.plans.mart import dimensions
from tillstar.plans.mart.facts import (
    ValidatedFact,
    DeductionMode,
    validate_sales_by_sku,
    validate_total_by_order,
)
from tillstar.schemas import DIM_SKU
from tillstar.sources.store import Store, quarantine_table_name

ID_COLUMNS = ["order_id", "customer_id", "sku_id"]

_AS_FOLDED, _IN_CAPITALS, _IN_FULL = "", "^", "="


def load_sales(
    store: Store,
    lines: DataFrame,
    product_sheet: DataFrame,
    normalize: Callable[[Column], Column] = case_blind,
    match_date: bool = False,
    deduct: DeductionMode = "full",
) -> None:
    """Append new SKUs to ``dim_sku`` and rebuild both facts, comparing ids after applying ``normalize``.

    SKUs and lines keep their original ids, and an order uses the minimum across its lines. Existing SKUs are all
    retained, even equivalent ones, so the line fact also gets ``dim_sku_id``: the minimum matching dimension id.
    """
    sku_key = normalize(F.col("sku_id"))
    with store.change() as txn, Store.passing(
        store.spark, "folded"
    ) as temp_store, temp_store.change() as staging:
        products = staging.append(
            "products",
            dimensions.complete_products(product_sheet).withColumn("key", sku_key),
        )
        existing_skus = staging.append(
            "skus", txn.read("dim_sku", DIM_SKU).select("sku_id", sku_key.alias("key"))
        )
        txn.clear(quarantine_table_name("dim_sku"))
        new_skus = txn.append(
            "dim_sku", dimensions.new_skus(products, existing_skus, "key")
        )
        skus = (
            existing_skus.union(new_skus.select("sku_id", sku_key))
            .groupBy("key")
            .agg(F.min("sku_id"))
        )
        skus = staging.append("keys", skus.toDF("sku_id", "dim_sku_id"))

        normalized_df = lines.withColumns(
            {
                "spelt": F.struct(*ID_COLUMNS),
                **{name: normalize(F.col(name)) for name in ID_COLUMNS},
            }
        )
        normalized_df, dates = staging.append(
            "lines", normalized_df.withColumn("spelt", _compact_original_ids())
        ), txn.read("dim_date")
        mismatched_df = staging.append(
            "irregular", _find_mismatched_skus(normalized_df, skus)
        )
        line_fact = validate_sales_by_sku(normalized_df, match_date, deduct).against(
            dates
        )
        profile = line_fact.profile
        joined_df = skew_safe_join(
            line_fact.rows,
            mismatched_df,
            ["sku_id"],
            "left",
            profile,
            profile.tasks(["sku_id"]),
        )
        is_exact_match = F.col("sku_id").isNotNull() & F.col("irregular").isNull()
        dim_sku_id = F.when(is_exact_match, F.col("spelt.sku_id")).otherwise(
            F.col("dim_sku_id")
        )
        line_fact = replace(
            line_fact,
            rows=joined_df.withColumn("spelt", _expand_original_ids()).withColumn(
                "dim_sku_id", dim_sku_id
            ),
            checks=line_fact.checks
            | {
                "unknown_sku": F.col("sku_id").isNotNull()
                & F.col("dim_sku_id").isNull()
            },
        )
        txn.replace("sales_by_sku", _restore_original_ids(line_fact, "dim_sku_id"))
        order_fact = validate_total_by_order(
            normalized_df, match_date, spelt=F.min(_expand_original_ids())
        ).against(dates)
        txn.replace("total_by_order", _restore_original_ids(order_fact))


def _find_mismatched_skus(normalized_df: DataFrame, skus: DataFrame) -> DataFrame:
    """Return normalized SKU ids missing from the dimension or spelled differently on a line, with ``dim_sku_id``.

    Only these need to be joined to the lines. They are usually few enough to broadcast, whereas joining the full
    dimension would shuffle every line again.
    """
    line_skus = (
        normalized_df.select(
            "sku_id", _expand_original_ids()["sku_id"].alias("spelling")
        )
        .dropna(subset="sku_id")
        .distinct()
    )
    mismatched_df = line_skus.join(skus, "sku_id", "left").filter(
        ~F.equal_null("spelling", "dim_sku_id")
    )
    return (
        mismatched_df.select("sku_id", "dim_sku_id")
        .distinct()
        .withColumn("irregular", F.lit(True))
    )


def _compact_original_ids() -> Column:
    """Encode ids in ``spelt`` as markers if derivable from the normalized ids. `_expand_original_ids` decodes them."""

    def encode(raw: Column, normalized: Column) -> Column:
        marker = F.when(raw == normalized, _AS_FOLDED).when(
            is_ascii(normalized) & (raw == F.upper(normalized)), _IN_CAPITALS
        )
        return marker.otherwise(F.concat(F.lit(_IN_FULL), raw))

    return F.struct(
        *[encode(F.col("spelt")[name], F.col(name)).alias(name) for name in ID_COLUMNS]
    )


def _expand_original_ids() -> Column:
    def decode(encoded: Column, normalized: Column) -> Column:
        decoded = F.when(encoded == _AS_FOLDED, normalized).when(
            encoded == _IN_CAPITALS, F.upper(normalized)
        )
        return decoded.otherwise(F.substr(encoded, F.lit(len(_IN_FULL) + 1)))

    return F.struct(
        *[decode(F.col("spelt")[name], F.col(name)).alias(name) for name in ID_COLUMNS]
    )


def _restore_original_ids(fact: ValidatedFact, *extra_cols: str) -> ValidationResult:
    result = fact.screened
    original_ids = {
        name: F.col("spelt")[name] for name in ID_COLUMNS if name in result.columns
    }
    return replace(
        result,
        columns={**result.columns, **original_ids, **passthrough_columns(extra_cols)},
    )
