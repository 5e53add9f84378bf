"""Date parsing for the English and Thai "created" labels on social media posts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.cells import parse_iso_date

ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
THAI_MONTHS = (
    "มกราคม กุมภาพันธ์ มีนาคม เมษายน พฤษภาคม มิถุนายน กรกฎาคม สิงหาคม กันยายน ตุลาคม พฤศจิกายน ธันวาคม"
).split()
# Thai dates count years in the Buddhist era.
BUDDHIST_ERA_OFFSET = 543
# Relative-time suffixes, mapped to minutes per unit.
AGE_UNITS = {"m": 1, "h": 60, "d": 1440, " นาที": 1, " ชม.": 60, " วัน": 1440}

_WRITTEN_DATE_PATTERN = r"\A([0-9]{1,2}) ([^ ]+) ([0-9]{4})\z"
_AGE_PATTERN = rf"\A([0-9]{{1,4}})({'|'.join(map(re.escape, AGE_UNITS))})\z"


def absolute_label_date(label: Column) -> Column:
    """Parse a valid date like ``2024-03-05``, ``5 March 2024`` or ``5 มีนาคม 2567``, returning null otherwise."""
    day, month_name, year = (
        F.regexp_extract(label, _WRITTEN_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    en_month, th_month = (
        F.array_position(F.lit(months), month_name)
        for months in (ENGLISH_MONTHS, THAI_MONTHS)
    )
    gregorian_year = year.try_cast("int") - F.when(
        th_month > 0, BUDDHIST_ERA_OFFSET
    ).otherwise(0)
    iso_text = F.format_string(
        "%04d-%02d-%02d", gregorian_year, en_month + th_month, day.try_cast("int")
    )
    return F.coalesce(parse_iso_date(label), parse_iso_date(iso_text))


def parse_relative_date(label: Column, reference_time: Column) -> Column:
    """Convert an age like ``5h`` or ``3 วัน`` to a date relative to ``reference_time``. Other labels yield null."""
    amount, unit = (F.regexp_extract(label, _AGE_PATTERN, group) for group in (1, 2))
    minutes_per_unit = F.coalesce(
        *[F.when(unit == suffix, minutes) for suffix, minutes in AGE_UNITS.items()]
    )
    return F.to_date(
        reference_time
        - F.make_dt_interval(mins=amount.try_cast("int") * minutes_per_unit)
    )
