"""Expressions for parsing spreadsheet cell text. Invalid input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Placeholders for missing values, written by users or spreadsheet software.
MISSING_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "nan")

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_NUMBER_PATTERN = r" *-?[0-9]+(\.[0-9]+)? *"


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def null_if_missing(cell: Column) -> Column:
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format, returning null otherwise."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def cell_date(cell: Column) -> Column:
    """Parse the date from a valid ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` string."""
    return F.when(
        cell.rlike(rf"\A{_DATE_PATTERN}( {_TIME_PATTERN})?\z"),
        F.substring(cell, 1, 10).try_cast("date"),
    )


def is_number(cell: Column) -> Column:
    """Check whether the cell is a plain decimal: no plus sign, exponent, currency or thousands separator."""
    return cell.rlike(rf"\A{_NUMBER_PATTERN}\z")


def parse_integer(cell: Column, data_type: DataType) -> Column:
    """Parse a plain decimal as the integer ``data_type``, rounding half away from zero. Return null on overflow."""
    return F.when(
        is_number(cell), F.trim(cell).try_cast("decimal(20,0)").try_cast(data_type)
    )
