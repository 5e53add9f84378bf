"""All-or-nothing sales load: one invalid row blocks both fact tables, as database constraints would."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import deduct_promotion, sum_or_zero
from tillstar.operators.screening import alias_columns
from tillstar.operators.skew import skew_safe_join
from tillstar.plans.mart.facts import (
    DeductionMode,
    validate_sales_by_sku,
    validate_total_by_order,
)
from tillstar.plans.mart.orders import (
    ORDER_CUSTOMER_KEY,
    filter_positive_total,
    compute_order_promotion,
)
from tillstar.session import cached, create_small_dataframe
from tillstar.sources.store import Transaction, Store

CHECK_RESULT_SCHEMA = "table_name string, check_name string, bad_rows long"


class CheckResult(NamedTuple):
    table_name: str
    check_name: str
    bad_rows: int


class FactValidator:
    """Builds both facts from order lines and validates them against the dimensions before anything is written."""

    def __init__(
        self,
        lines: DataFrame,
        dates: DataFrame,
        skus: DataFrame,
        match_date: bool = False,
        deduct: DeductionMode = "full",
    ):
        self._line_fact = validate_sales_by_sku(lines, match_date, deduct).against(
            dates, skus
        )
        self._order_fact = validate_total_by_order(lines, match_date).against(dates)
        line_failures = {
            name: sum_or_zero("copies", where=failed)
            for name, failed in self._line_fact.checks.items()
        }
        if not match_date and deduct == "full":
            line_failures["overflow"] = F.lit(_count_sales_overflows(lines)).cast(
                "long"
            )
        order_failures = {
            name: F.count_if(failed) for name, failed in self._order_fact.checks.items()
        }
        counts_df = _summarize_checks(
            "sales_by_sku", self._line_fact.rows, line_failures
        )
        counts_df = counts_df.union(
            _summarize_checks("total_by_order", self._order_fact.rows, order_failures)
        )
        self.findings = [CheckResult(*row) for row in counts_df.collect()]

    def replace_facts(self, txn: Transaction) -> None:
        txn.replace("sales_by_sku", self._line_fact.screened)
        txn.replace("total_by_order", self._order_fact.screened)


def load_facts_if_valid(
    store: Store,
    lines: DataFrame,
    match_date: bool = False,
    deduct: DeductionMode = "full",
) -> DataFrame:
    """Validate both facts against the store's dimensions, and replace them only if every check passes.

    Returns ``bad_rows`` per table and check, including zeros, and whether the facts were ``published``.
    Nothing is written until all checks have run, and no row is dropped to make a check pass.
    """
    with store.change() as txn:
        validator = FactValidator(
            lines, txn.read("dim_date"), txn.read("dim_sku"), match_date, deduct
        )
        if published := not any(result.bad_rows for result in validator.findings):
            validator.replace_facts(txn)
    report = [(*result, published) for result in validator.findings]
    return create_small_dataframe(
        store.spark, report, f"{CHECK_RESULT_SCHEMA}, published boolean"
    )


def _count_sales_overflows(lines: DataFrame) -> int:
    """Count the line fact rows whose ``sales`` overflows a 32-bit integer.

    A line's fanned-out rows get the same result on every other check, but each deducts a different order's
    promotion. Only promotions that overflow with the global minimum or maximum sales are joined to their lines.
    """

    def overflows_with(sales: Column) -> Column:
        return ~deduct_promotion(sales, F.col("promotion")).between(-(2**31), 2**31 - 1)

    paid_df = filter_positive_total(lines, "order_date")
    min_sales, max_sales = paid_df.agg(F.min("sales"), F.max("sales")).first()
    candidates = compute_order_promotion(lines).filter(
        overflows_with(F.lit(min_sales)) | overflows_with(F.lit(max_sales))
    )
    with cached(candidates.select(*ORDER_CUSTOMER_KEY, "promotion")) as promotions:
        if promotions.count() == 0:
            return 0
        return (
            skew_safe_join(paid_df, promotions, ORDER_CUSTOMER_KEY)
            .filter(overflows_with(F.col("sales")))
            .count()
        )


def _summarize_checks(
    table: str, df: DataFrame, count_exprs: dict[str, Column]
) -> DataFrame:
    totals_df = df.agg(*alias_columns(count_exprs)).withColumn(
        "table_name", F.lit(table)
    )
    return totals_df.unpivot("table_name", list(count_exprs), "check_name", "bad_rows")
