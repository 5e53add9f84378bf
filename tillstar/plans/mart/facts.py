"""The two sales fact tables and their validation checks.

By default the facts reproduce the figures in the shop's existing dashboards, which have two known issues:

* Lines are joined to orders on order id and customer, not on date. An order with k dates fans each line out
  k times, which duplicates the line fact's key and inflates the order fact's sums. ``match_date=True`` fixes this.
* The order's full promotion is deducted from each line's ``sales``, although ``promotion`` shows only the
  line's share. ``deduct="allocated"`` fixes this.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.money import deduct_promotion
from tillstar.operators.conform import has_integer_overflow, project_columns
from tillstar.operators.keys import flag_unknown_keys
from tillstar.operators.screening import (
    ValidationResult,
    any_null,
    failed_checks,
    passthrough_columns,
)
from tillstar.operators.skew import KeyProfile, apply_in_one_shuffle, with_group_totals
from tillstar.plans.mart.orders import (
    ORDER_CUSTOMER_KEY,
    allocate_evenly,
    attach_promotion,
    filter_positive_total,
    order_totals,
)
from tillstar.schemas import (
    LINE_AMOUNTS,
    LINE_KEY,
    ORDER_AMOUNTS,
    ORDER_KEY,
    SALES_BY_SKU,
    TOTAL_BY_ORDER,
)

DeductionMode = Literal["full", "allocated"]

# Day number used in place of a null date, because collect_set ignores nulls.
_NULL_DATE_SENTINEL = -(2**31)


@dataclass(frozen=True)
class ValidatedFact:
    """Fact rows with widened types, and the named conditions under which a row is rejected."""

    rows: DataFrame
    schema: StructType
    checks: dict[str, Column]
    evidence: list[str]
    profile: KeyProfile

    def against(self, dates: DataFrame, skus: DataFrame | None = None) -> ValidatedFact:
        """Return a copy with added foreign key checks against the given dimensions."""
        dimension_keys = get_dimension_keys(dates, skus)
        flagged_df = flag_unknown_keys(self.rows, dimension_keys, self.profile)
        return replace(
            self,
            rows=flagged_df,
            checks=self.checks | passthrough_columns(dimension_keys),
        )

    @property
    def screened(self) -> ValidationResult:
        return ValidationResult(
            self.rows,
            failed_checks(self.checks),
            project_columns(self.schema),
            self.evidence,
        )


def sales_by_sku(
    lines: DataFrame, match_date: bool = False, deduct: DeductionMode = "full"
) -> DataFrame:
    """Build the unvalidated line fact: paid lines net of promotion, with ``sales`` as bigint.

    Columns of ``lines`` pass through, except for the order-level amounts.
    """

    def build(df: DataFrame, profile: KeyProfile) -> DataFrame:
        paid_df = filter_positive_total(attach_promotion(df, match_date, profile))
        return _deduct_promotion(
            allocate_evenly(paid_df, "promotion", ["order_id"], profile=profile), deduct
        )

    profile = _profile_keys(lines)
    return (
        apply_in_one_shuffle(lines, ORDER_KEY, build, profile)
        if match_date
        else build(lines, profile)
    )


def total_by_order(
    lines: DataFrame,
    match_date: bool = False,
    profile: KeyProfile | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Build the unvalidated order fact, including cancelled orders, with bigint sums and any ``extra_aggs``."""

    def build(df: DataFrame, _: KeyProfile) -> DataFrame:
        # Each partition has one row per date, so its size is bounded by the number of dates, not of lines.
        window = Window.partitionBy(*ORDER_CUSTOMER_KEY)
        fanout = F.when(any_null(ORDER_KEY), 1).otherwise(F.count("*").over(window))
        scaled = {name: F.col(name) * fanout for name in LINE_AMOUNTS}
        return order_totals(df, **extra_aggs).withColumns(
            scaled | {"promotion": F.avg("promotion").over(window)}
        )

    profile = profile or KeyProfile(lines)
    orders = (
        order_totals(lines, **extra_aggs)
        if match_date
        else apply_in_one_shuffle(lines, ORDER_KEY, build, profile)
    )
    promotion = F.when(~any_null(ORDER_KEY), F.col("promotion").cast("float"))
    return orders.withColumn("promotion", promotion).select(
        *TOTAL_BY_ORDER.names, *extra_aggs
    )


def validate_sales_by_sku(
    lines: DataFrame, match_date: bool = False, deduct: DeductionMode = "full"
) -> ValidatedFact:
    """Build `sales_by_sku` with primary key and value range checks. All four groupings share one shuffle.

    A line that matches k orders has a duplicate key and can never be loaded, so the fan-out is not materialized.
    It stays one row with its own order's promotion, and ``copies`` holds the number of fact rows it represents.
    """

    def build(df: DataFrame, profile: KeyProfile) -> DataFrame:
        df = attach_promotion(df, match_date=True, profile=profile)
        df = (
            df.withColumn("copies", F.lit(1))
            if match_date
            else _add_fanout_count(df, profile)
        )
        paid_df = with_group_totals(
            filter_positive_total(df), LINE_KEY, {"key_lines": F.count("*")}, profile
        )
        return allocate_evenly(paid_df, "promotion", ["order_id"], "copies", profile)

    profile = _profile_keys(lines)
    fact_df = _deduct_promotion(
        apply_in_one_shuffle(lines, LINE_KEY, build, profile), deduct
    )
    checks = {
        "null_key": any_null(LINE_KEY),
        "repeated_key": ~any_null(LINE_KEY)
        & (F.col("key_lines") * F.col("copies") > 1),
        "overflow": has_integer_overflow(SALES_BY_SKU),
    }
    evidence_cols = [name for name in fact_df.columns if name != "key_lines"]
    return ValidatedFact(fact_df, SALES_BY_SKU, checks, evidence_cols, profile)


def validate_total_by_order(
    lines: DataFrame, match_date: bool = False, **extra_aggs: Column
) -> ValidatedFact:
    """Build `total_by_order` with primary key and value range checks. Grouping by the key makes it unique."""
    checks = {
        "null_key": any_null(ORDER_KEY),
        "repeated_key": F.lit(False),
        "overflow": has_integer_overflow(TOTAL_BY_ORDER),
    }
    profile = KeyProfile(lines, expected=[["order_date"]])
    fact_df = total_by_order(lines, match_date, profile, **extra_aggs)
    return ValidatedFact(fact_df, TOTAL_BY_ORDER, checks, fact_df.columns, profile)


def get_dimension_keys(
    dates: DataFrame, skus: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Map each foreign key check name to its dimension's keys, aliased to the fact's column name."""
    dimension_keys = {
        "unknown_date": dates.select(F.col("date_id").alias("order_date"))
    }
    return (
        dimension_keys
        if skus is None
        else dimension_keys | {"unknown_sku": skus.select("sku_id")}
    )


def _profile_keys(lines: DataFrame) -> KeyProfile:
    """Profile all of the line fact's grouping and join keys in one scan."""
    return KeyProfile(
        lines,
        expected=[
            ["order_id"],
            ORDER_CUSTOMER_KEY,
            ORDER_KEY,
            LINE_KEY,
            ["order_date"],
            ["sku_id"],
        ],
    )


def _add_fanout_count(lines: DataFrame, profile: KeyProfile) -> DataFrame:
    """Add ``copies``, the number of orders each line matches. The collected set is bounded by the number of dates."""
    distinct_days = F.collect_set(
        F.coalesce(F.unix_date("order_date"), F.lit(_NULL_DATE_SENTINEL))
    )
    counted_df = with_group_totals(
        lines, ORDER_CUSTOMER_KEY, {"copies": distinct_days}, profile, then=F.size
    )
    return counted_df.withColumn(
        "copies", F.when(any_null(ORDER_KEY), 1).otherwise(F.col("copies"))
    )


def _deduct_promotion(allocated_df: DataFrame, deduct: DeductionMode) -> DataFrame:
    if deduct not in ("full", "allocated"):
        raise ValueError(f"deduct must be 'full' or 'allocated', not {deduct!r}")
    shares = F.col("shares") if deduct == "allocated" else None
    amounts = {
        "sales": deduct_promotion(F.col("sales"), F.col("promotion"), shares),
        "promotion": F.col("share").cast("float"),
    }
    return allocated_df.withColumns(amounts).drop("shares", "share", *ORDER_AMOUNTS)
