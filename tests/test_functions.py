import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from tillstar.functions import cells, dates, labels, money, text
from tillstar.session import create_small_dataframe

INTS = st.integers(-(2**31), 2**31 - 1)


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = create_small_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def round_half_away_from_zero(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(INTS, st.integers(0, 10**9), st.integers(1, 10**9)),
        min_size=50,
        max_size=50,
    )
)
@example(
    [
        (0, 1, 20_000),
        (-1, 19_999, 20_000),
        (2, 1, 2),
        (-3, 1, 2),
        (0, 49_996, 100_000),
        (2**31 - 1, 0, 10**9),
    ]
)
def test_means_are_exact(spark, cases):
    sums = [
        (quotient * count + remainder % count, count)
        for quotient, remainder, count in cases
    ]
    mean = money.exact_mean(F.col("total"), F.col("n"))
    results = (
        create_small_dataframe(spark, sums, "total long, n long")
        .select("*", mean, money.round_to_bigint(mean))
        .collect()
    )
    for total, count, decimal_mean, integer_mean in results:
        assert (
            decimal_mean
            == Decimal(round_half_away_from_zero(Fraction(total * 10_000, count)))
            / 10_000
        )
        assert integer_mean == round_half_away_from_zero(Fraction(decimal_mean))


def test_allocated_promotion_is_deducted_before_rounding(spark):
    cases_df = create_small_dataframe(
        spark,
        product(range(-3, 4), range(-7, 8), range(1, 5)),
        "sales int, promotion int, shares int",
    )
    net_sales = money.deduct_promotion(
        F.col("sales"), F.col("promotion"), F.col("shares")
    )
    for sales, promotion, shares, actual in cases_df.select("*", net_sales).collect():
        assert actual == round_half_away_from_zero(sales - Fraction(promotion, shares))


def test_parses_numeric_cells(spark):
    valid_cases = {
        "12.5": 13,
        "-12.5": -13,
        " 007 ": 7,
        "0.4" + "9" * 60: 0,
        "32767.4": 32767,
        "0" * 60 + "1": 1,
    }
    cases = valid_cases | dict.fromkeys(
        ["32767.5", "9" * 60, "+1", "1.", "1e2", "1,000", "฿5", "๕", "5\n", "", None]
    )
    assert (
        evaluate(spark, lambda cell: cells.parse_integer(cell, ShortType()), cases)
        == cases
    )


def test_parses_date_cells(spark):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-01-05 10:11:12": date(2024, 1, 5),
    }
    cases = valid_cases | dict.fromkeys(
        [
            "2023-02-29",
            "2024-1-5",
            "2024-01-05 24:00:00",
            "0000-01-01",
            " 2024-01-05",
            None,
        ]
    )
    assert evaluate(spark, cells.cell_date, cases) == cases


def test_calendar_bounds_cover_current_and_next_year():
    assert dates.calendar_bounds(date(2024, 6, 15)) == (
        date(2024, 1, 1),
        date(2025, 12, 31),
    )
    assert dates.calendar_bounds()[0] <= date.today() < dates.calendar_bounds()[1]


def test_parses_absolute_and_relative_date_labels(spark):
    march_5 = date(2024, 3, 5)
    absolute_cases = dict.fromkeys(
        ["2024-03-05", "5 March 2024", "05 มีนาคม 2567"], march_5
    )
    absolute_cases |= dict.fromkeys(
        ["5 march 2024", "30 February 2024", "5  March 2024", "5h", None]
    )
    assert evaluate(spark, labels.absolute_label_date, absolute_cases) == absolute_cases

    captured_at = F.lit(datetime(2024, 3, 6, 0, 30).isoformat()).cast("timestamp_ntz")
    relative_cases = {
        "30m": date(2024, 3, 6),
        "31 นาที": march_5,
        "24 ชม.": march_5,
        "6d": date(2024, 2, 29),
    }
    relative_cases |= dict.fromkeys(["5 h", "5ชม.", "5 ชมx", "10000m", "5H", None])
    assert (
        evaluate(
            spark,
            lambda label: labels.parse_relative_date(label, captured_at),
            relative_cases,
        )
        == relative_cases
    )


def test_extracts_hashtags_handles_and_keyword_mentions(spark):
    hashtag_cases = {
        "a#Tag #TAG, ##ฟ้า_1 # #é": ["tag", "ฟ้า_1", "é"],
        "none": [],
        None: None,
    }
    assert evaluate(spark, text.hashtags, hashtag_cases) == hashtag_cases
    handle_cases = {
        "@al x@bo @cy, \n@al @ @d\N{NO-BREAK SPACE}e": [
            "al",
            "cy,",
            "d\N{NO-BREAK SPACE}e",
        ]
    }
    assert evaluate(spark, text.handles, handle_cases) == handle_cases
    keyword_cases = {"#xNÉ (C++)x": True, "ne (c++)": False, None: None}
    assert (
        evaluate(
            spark, lambda caption: text.mentions(caption, "né (c++)"), keyword_cases
        )
        == keyword_cases
    )
