"""Refresh the mart directly from uploaded workbooks, either quarantining invalid rows or failing the whole load.

The date dimension is extended to cover ``bounds`` if given, otherwise the year of ``run_date`` (default: today)
and the following year. See `tillstar.plans.mart.facts` for ``match_date`` and ``deduct``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from tillstar.functions.dates import calendar_bounds
from tillstar.operators.conform import conform_schema
from tillstar.plans.intake.sheets import PRODUCT_SHEET, TRANSACTION_SHEET
from tillstar.plans.mart import dimensions
from tillstar.plans.mart.facts import DeductionMode
from tillstar.plans.mart.gate import CheckResult, FactValidator
from tillstar.plans.mart.loads import write_mart
from tillstar.schemas import DIM_DATE, DIM_SKU, FACTS, TRANSACTIONS
from tillstar.sources.store import Transaction, Snapshot, Store, quarantine_table_name
from tillstar.sources.workbooks import decode_sheets, extract_sheet_table

log = logging.getLogger(__name__)


class LoadValidationError(ValueError):
    """Raised when a load fails validation and publishes nothing. ``findings`` holds all of its check results."""

    def __init__(self, check_results: Sequence[CheckResult]):
        failures = [
            f"{table} {check}: {count}"
            for table, check, count in check_results
            if count
        ]
        super().__init__(f"nothing was published; {', '.join(failures)}")
        self.findings = list(check_results)


def refresh_from_workbooks(
    store: Store,
    workbooks: DataFrame,
    run_date: date | None = None,
    bounds: tuple[date, date] | None = None,
    match_date: bool = False,
    deduct: DeductionMode = "full",
    allow_empty: bool = False,
) -> None:
    """Extend both dimensions and rebuild both facts, quarantining unusable sheets and invalid rows.

    Empty input, or a date dimension that covers no orders, would leave the facts empty. Unless ``allow_empty`` is
    set, such a load raises `LoadValidationError`, and each fact's accepted and rejected row counts are logged.
    """
    with store.change() as txn, _stage_workbooks(workbooks) as (
        staging,
        products,
        rejected_sheets,
    ):
        txn.replace(quarantine_table_name("workbooks"), rejected_sheets)
        txn.replace(
            quarantine_table_name("transactions"),
            staging.read(quarantine_table_name("transactions")),
        )
        bounds = bounds or calendar_bounds(run_date)
        write_mart(
            txn, staging.read("transactions"), products, bounds, match_date, deduct
        )
        if not allow_empty:
            _require_non_empty(txn)


def refresh_strict(
    store: Store,
    workbooks: DataFrame,
    run_date: date | None = None,
    bounds: tuple[date, date] | None = None,
    match_date: bool = False,
    deduct: DeductionMode = "full",
) -> list[CheckResult]:
    """Run all checks first, and publish the refresh only if nothing would be quarantined.

    Returns the check results, all zero, on success. Otherwise raises `LoadValidationError` and changes no tables.
    """
    with store.change() as txn, _stage_workbooks(workbooks) as (
        staging,
        products,
        rejected_sheets,
    ):
        lines = staging.read("transactions")
        dates = txn.read("dim_date", DIM_DATE)
        skus = txn.read("dim_sku", DIM_SKU)
        date_spine = dimensions.date_spine(
            store.spark, *(bounds or calendar_bounds(run_date))
        )
        new_dates = dimensions.new_days(date_spine, dates)
        new_skus = dimensions.new_skus(products, skus)
        sku_reject_counts = dict(new_skus.rejected.groupBy("reason").count().collect())
        validator = FactValidator(
            lines,
            dates.union(new_dates),
            skus.union(new_skus.accepted),
            match_date,
            deduct,
        )
        check_results = [
            CheckResult("workbooks", "unusable_sheet", rejected_sheets.count()),
            CheckResult(
                "staging",
                "bad_cell",
                staging.read(quarantine_table_name("transactions")).count(),
            ),
            CheckResult("staging", "no_rows", int(lines.isEmpty())),
            *[
                CheckResult("dim_sku", reason, sku_reject_counts.get(reason, 0))
                for reason in ("too_long", "repeated_key")
            ],
            *validator.findings,
        ]
        if any(result.bad_rows for result in check_results):
            raise LoadValidationError(check_results)
        for table in ("workbooks", "transactions", "dim_sku"):
            txn.clear(quarantine_table_name(table))
        txn.append("dim_date", new_dates)
        txn.append("dim_sku", new_skus)
        validator.replace_facts(txn)
    return check_results


@contextmanager
def _stage_workbooks(
    workbooks: DataFrame,
) -> Iterator[tuple[Snapshot, DataFrame, DataFrame]]:
    """Yield a snapshot of the typed ``transactions`` and their quarantine, the product rows and the rejected sheets.

    Each workbook is parsed once and each cell is cast once. All staged data is deleted when the context exits.
    """
    sheets = decode_sheets(
        workbooks, [TRANSACTION_SHEET, PRODUCT_SHEET], keep=["workbook_id", "file_name"]
    )
    with Store.passing(workbooks.sparkSession, "uploads") as temp_store:
        with temp_store.change() as staging:
            sheets = staging.append("sheets", sheets)
            raw_lines = extract_sheet_table(sheets, TRANSACTION_SHEET)
            products = extract_sheet_table(sheets, PRODUCT_SHEET)
            staging.append(
                "transactions", conform_schema(raw_lines.accepted, TRANSACTIONS)
            )
        yield staging, products.accepted, raw_lines.rejected.union(products.rejected)


def _require_non_empty(txn: Transaction) -> None:
    for table in ("workbooks", "transactions", "dim_sku"):
        log.info(
            "%s: %d refused", table, txn.read(quarantine_table_name(table)).count()
        )
    check_results = []
    for fact in FACTS:
        accepted_count, rejected_df = txn.read(fact).count(), txn.read(
            quarantine_table_name(fact)
        )
        rejections = [
            CheckResult(fact, *row)
            for row in rejected_df.groupBy("reason").count().collect()
        ]
        log.info(
            "%s: %d accepted, %d refused",
            fact,
            accepted_count,
            sum(result.bad_rows for result in rejections),
        )
        check_results += (
            [] if accepted_count else [CheckResult(fact, "no_rows", 1), *rejections]
        )
    if check_results:
        raise LoadValidationError(check_results)
