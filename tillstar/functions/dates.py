"""Date expressions that are independent of the session time zone and system locale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_bounds(as_of: date | None = None) -> tuple[date, date]:
    """Return 1 January of the year of ``as_of`` (default: today) and 31 December of the following year."""
    year = (as_of or date.today()).year
    return date(year, 1, 1), date(year + 1, 12, 31)


def date_parts(date_col: Column) -> dict[str, Column]:
    return {
        "date_year": F.year(date_col),
        "date_month": F.month(date_col),
        "date_day": F.dayofmonth(date_col),
    }


def date_names(date_col: Column) -> dict[str, Column]:
    """Return the three-letter English month and weekday names."""
    return {
        "date_monthname": F.monthname(date_col),
        "date_dayname": F.dayname(date_col),
    }


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.trunc(date_col, "week")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def build_period_filters(time_col: str, cutoffs: Sequence[date]) -> list[Column]:
    """Return one filter per ``[start, end)`` period delimited by ``cutoffs``. The first and last are open-ended."""
    is_before = [
        F.lit(False),
        *[F.col(time_col) < F.lit(cutoff) for cutoff in cutoffs],
        F.lit(True),
    ]
    return [
        ~before_start & before_end for before_start, before_end in pairwise(is_before)
    ]
