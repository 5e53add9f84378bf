"""Fact table tests using example orders with hand-computed results.

A has its promotion of 30 deducted from both lines. B is cancelled. C and D round 2.5 and -2.5 away from zero, and D
has an unpaid line. E has two customers. X has two dates, so each of its lines joins to two promotions.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import building
from tests.comparing import collect_sorted_rows
from tillstar.plans.mart import facts, orders
from tillstar.sources.tables import read_table

COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "sku_id",
    "sales",
    "net_sales",
    "shipping_fee",
    "total",
]
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
EXAMPLE_LINES = [
    ("A", "c1", FIRST, "s1", 100, 270, 40, 310),
    ("A", "c1", FIRST, "s2", 200, 270, 40, 310),
    ("B", "c2", FIRST, "s1", 150, 0, 20, 0),
    ("C", "c3", FIRST, "s1", 50, 90, 10, 108),
    ("C", "c3", FIRST, "s2", 50, 91, 11, 108),
    ("D", "c4", FIRST, "s1", 60, 100, 0, 205),
    ("D", "c4", FIRST, "s2", 40, 100, 0, 0),
    ("E", "c5", FIRST, "s1", 100, 90, 0, 90),
    ("E", "c6", FIRST, "s1", 100, 80, 0, 80),
    ("X", "c7", FIRST, "s1", 100, 90, 0, 90),
    ("X", "c7", SECOND, "s2", 100, 80, 0, 80),
]
EXPECTED_VALID_LINES = [
    ("A", 70, 15),
    ("A", 170, 15),
    ("C", 47, 1.5),
    ("C", 47, 1.5),
    ("D", 63, -3),
    ("E", 80, 10),
    ("E", 90, 5),
]


@pytest.fixture
def lines(spark):
    return building.lines(spark, *[dict(zip(COLUMNS, row)) for row in EXAMPLE_LINES])


def collect_measures(fact_df, *order_ids: str) -> list[tuple]:
    return collect_sorted_rows(
        fact_df.filter(F.col("order_id").isin(*order_ids)) if order_ids else fact_df,
        "order_id",
        "sales",
        "promotion",
    )


def test_implied_promotions(lines):
    expected = [
        ("A", 30),
        ("B", 170),
        ("C", 3),
        ("D", -3),
        ("E", 10),
        ("E", 20),
        ("X", 10),
        ("X", 20),
    ]
    assert (
        collect_sorted_rows(
            orders.compute_order_promotion(lines), "order_id", "promotion"
        )
        == expected
    )


def test_line_fact(lines):
    fanned_out = [("X", 80, 5), ("X", 80, 5), ("X", 90, 2.5), ("X", 90, 2.5)]
    assert (
        collect_measures(facts.sales_by_sku(lines)) == EXPECTED_VALID_LINES + fanned_out
    )
    assert collect_measures(facts.sales_by_sku(lines, match_date=True)) == [
        *EXPECTED_VALID_LINES,
        ("X", 80, 10),
        ("X", 90, 5),
    ]
    assert collect_measures(facts.sales_by_sku(lines, deduct="allocated"), "A") == [
        ("A", 85, 15),
        ("A", 185, 15),
    ]


def test_order_fact(lines):
    fact_df = facts.total_by_order(lines)
    assert collect_sorted_rows(
        fact_df,
        "order_id",
        "sales",
        "quantity",
        "net_sales",
        "shipping_fee",
        "total",
        "promotion",
    ) == [
        ("A", 300, 2, 270, 40, 310, 30),
        ("B", 150, 1, 0, 20, 0, 170),
        ("C", 100, 2, 91, 11, 108, 3),
        ("D", 100, 2, 100, 0, 103, -3),
        ("E", 100, 1, 80, 0, 80, 20),
        ("E", 100, 1, 90, 0, 90, 10),
        ("X", 200, 2, 80, 0, 80, 15),
        ("X", 200, 2, 90, 0, 90, 15),
    ]
    assert collect_measures(facts.total_by_order(lines, match_date=True), "X") == [
        ("X", 100, 10),
        ("X", 100, 20),
    ]


def test_skewed_order_ids_produce_same_fact_rows(as_if_huge, lines):
    validation_result = facts.validate_sales_by_sku(lines).screened
    assert collect_measures(validation_result.accepted) == EXPECTED_VALID_LINES
    assert (
        collect_sorted_rows(
            validation_result.rejected, "row.order_id", "row.copies", "reason"
        )
        == [("X", 2, "repeated_key")] * 2
    )


def test_each_fact_uses_one_shuffle_and_no_python_udfs(spark, tiny_dir):
    lines_df = read_table(spark, tiny_dir, "order_lines")
    for fact in (
        facts.validate_sales_by_sku(lines_df),
        facts.validate_total_by_order(lines_df),
    ):
        plan = fact.rows._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.count("Exchange") == 1
            and plan.count("Sort [") == 1
            and "Python" not in plan
        )
