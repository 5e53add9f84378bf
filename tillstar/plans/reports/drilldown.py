"""Dashboard drill-down: totals for every combination of time and product hierarchy levels.

Line counts and sums are additive across levels, but distinct order and customer counts are not. Computing
both for all nine grouping sets would shuffle every line eighteen times. Instead, lines are partitioned once
by entity (an order or a customer, stored in the ``party`` column), and each line is flagged for the grouping
sets in which it is the entity's first occurrence in its group. These flags sum to the distinct counts.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.operators.screening import alias_columns
from tillstar.operators.skew import KeyProfile
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.plans.reports.star import join_date_dimension, join_sku_dimension

TIME_HIERARCHY = ["date_year", "date_month"]
PRODUCT_HIERARCHY = ["sku_brand", "item_id"]
# A level is the number of leading hierarchy columns included in the grouping set.
GROUPING_LEVELS = list(
    product(range(len(TIME_HIERARCHY) + 1), range(len(PRODUCT_HIERARCHY) + 1))
)

_ENTITY_KEY = ["party", "is_order"]
_MEASURES = ["lines", "sales", "quantity"]


def sales_drilldown(lines: DataFrame, dates: DataFrame, skus: DataFrame) -> DataFrame:
    """Roll up paid lines, orders, customers, sales and units. Level columns distinguish subtotals from null values."""
    paid_lines = filter_positive_total(lines)
    entity_lines = _explode_by_entity(
        join_sku_dimension(
            join_date_dimension(paid_lines, dates, *TIME_HIERARCHY),
            skus,
            *PRODUCT_HIERARCHY,
            profile=KeyProfile(paid_lines),
        )
    )
    num_salts = KeyProfile(_explode_by_entity(paid_lines)).salts(_ENTITY_KEY)
    if num_salts is None:
        partial_aggs = _count_first_occurrences(entity_lines)
    else:
        partial_aggs = _count_first_occurrences(
            entity_lines.filter(num_salts == 1)
        ).unionByName(_count_distinct(entity_lines.filter(num_salts > 1)))

    is_order = F.col("is_order")
    return partial_aggs.groupBy(
        "time_level", "product_level", *TIME_HIERARCHY, *PRODUCT_HIERARCHY
    ).agg(
        sum_or_zero("lines", where=is_order).alias("lines"),
        sum_or_zero("parties", where=is_order).alias("orders"),
        sum_or_zero("parties", where=~is_order).alias("customers"),
        sum_or_zero("sales", where=is_order).alias("gross_sales"),
        sum_or_zero("quantity", where=is_order).alias("units"),
    )


def _explode_by_entity(lines: DataFrame) -> DataFrame:
    """Emit two rows per line, one keyed by order and one keyed by customer."""
    entity_cols = F.stack(
        F.lit(2), "order_id", F.lit(True), "customer_id", F.lit(False)
    ).alias(*_ENTITY_KEY)
    return lines.select("*", entity_cols, F.lit(1).alias("lines"))


def _count_first_occurrences(entity_lines: DataFrame) -> DataFrame:
    for product_level in range(len(PRODUCT_HIERARCHY) + 1):
        entity_window = Window.partitionBy(
            *_ENTITY_KEY, *PRODUCT_HIERARCHY[:product_level]
        ).orderBy(*TIME_HIERARCHY)
        entity_lines = entity_lines.withColumn(
            f"previous_{product_level}",
            F.lag(F.struct(*TIME_HIERARCHY)).over(entity_window),
        )

    def is_first_occurrence(time_level: int, product_level: int) -> Column:
        seen = F.col(f"previous_{product_level}").isNotNull()
        for name in TIME_HIERARCHY[:time_level]:
            seen &= F.col(f"previous_{product_level}.{name}").eqNullSafe(F.col(name))
        return F.col("party").isNotNull() & ~seen

    first_counts = {
        f"firsts_{time_level}_{product_level}": F.count_if(
            is_first_occurrence(time_level, product_level)
        )
        for time_level, product_level in GROUPING_LEVELS
    }
    finest_grain = entity_lines.groupBy(
        "is_order", *TIME_HIERARCHY, *PRODUCT_HIERARCHY
    ).agg(*_sum_measures(), *alias_columns(first_counts))
    distinct_count = F.array(*map(F.sum, first_counts))[
        _grouping_level(TIME_HIERARCHY) * (len(PRODUCT_HIERARCHY) + 1)
        + _grouping_level(PRODUCT_HIERARCHY)
    ]
    return _cells(finest_grain, parties=distinct_count)


def _count_distinct(entity_lines: DataFrame) -> DataFrame:
    """Aggregate the few hot keys too large for one task. Partial aggregation shrinks their rows before the shuffle."""
    return _cells(entity_lines, parties=F.count_distinct("party"))


def _cells(df: DataFrame, parties: Column) -> DataFrame:
    grouping_sets = [
        ["is_order", *TIME_HIERARCHY[:time_level], *PRODUCT_HIERARCHY[:product_level]]
        for time_level, product_level in GROUPING_LEVELS
    ]
    level_cols = [
        _grouping_level(TIME_HIERARCHY).alias("time_level"),
        _grouping_level(PRODUCT_HIERARCHY).alias("product_level"),
    ]
    return df.groupingSets(
        grouping_sets, "is_order", *TIME_HIERARCHY, *PRODUCT_HIERARCHY
    ).agg(*level_cols, *_sum_measures(), parties.alias("parties"))


def _grouping_level(hierarchy: list[str]) -> Column:
    return (len(hierarchy) - sum(F.grouping(name) for name in hierarchy)).cast("int")


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]
