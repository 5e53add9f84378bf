"""Exact arithmetic on integer monetary amounts.

The mart stores means to four decimal places, rounded half away from zero. Doubles are occasionally off by one in
the last digit, and decimal division is about ten times slower than integer division, so this module divides integers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEN_THOUSAND = 10_000


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Return the nearest integer to ``dividend / divisor``, rounding half away from zero."""
    return divide_truncated(dividend * 2, divisor) - divide_truncated(dividend, divisor)


def exact_mean(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` 32-bit values summing to ``total`` as a four-place decimal, or null if empty."""
    scaled = divide_truncated(total, count) * _TEN_THOUSAND + divide_rounded(
        total % count * _TEN_THOUSAND, count
    )
    return scaled.cast("decimal(14,0)") * F.lit(Decimal(1) / _TEN_THOUSAND)


def round_to_bigint(amount: Column) -> Column:
    """Round a decimal amount to a bigint, half away from zero. A plain cast would truncate it."""
    return F.round(amount).cast("long")


def deduct_promotion(
    sales: Column, promotion: Column, num_shares: Column | None = None
) -> Column:
    """Subtract the order's full promotion, or one of ``num_shares`` equal shares, from line sales, in whole units."""
    if num_shares is None:
        return sales.cast("long") - promotion
    remainder = F.pmod(-promotion, num_shares)
    net_floor = sales - divide_truncated(promotion + remainder, num_shares)
    rounds_up = F.when(net_floor >= 0, remainder * 2 >= num_shares).otherwise(
        remainder * 2 > num_shares
    )
    return net_floor + rounds_up.cast("int")


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column``, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
