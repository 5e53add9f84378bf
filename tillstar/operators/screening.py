"""Row-level validation that splits data into accepted and quarantined rows without dropping any."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_SEPARATOR = ", "


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows to load into a table, each either accepted or rejected with a reason.

    Accepted rows have a null ``reason`` and are projected to ``columns``. Rejected rows keep the original
    values of the ``evidence`` columns. A store writes both outputs in a single pass over ``rows``.
    """

    rows: DataFrame
    reason: Column
    columns: Mapping[str, Column]
    evidence: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(self.reason.isNull()).select(
            *alias_columns(self.columns)
        )

    @property
    def rejected(self) -> DataFrame:
        """The quarantined records, each with its ``reason`` and the original ``row`` as a struct."""
        rejected_df = self.rows.filter(self.reason.isNotNull())
        return rejected_df.select(
            self.reason.alias("reason"), F.struct(*self.evidence).alias("row")
        )


def validate_rows(df: DataFrame, checks: Mapping[str, Column]) -> ValidationResult:
    """Reject the rows that fail any of the named ``checks`` and accept the others unchanged."""
    return ValidationResult(
        df, failed_checks(checks), passthrough_columns(df.columns), df.columns
    )


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of checks whose failure condition is true, or null if there are none."""
    return concat_reasons(
        F.when(has_failed, name) for name, has_failed in checks.items()
    )


def concat_reasons(reasons: Iterable[Column]) -> Column:
    return F.nullif(F.concat_ws(REASON_SEPARATOR, *reasons), F.lit(""))


def passthrough_columns(names: Iterable[str]) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(names: Iterable[str]) -> Column:
    return any_of(F.col(name).isNull() for name in names)
