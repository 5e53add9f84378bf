"""Check queries that have no exact SQL equivalent against reference values, within their error bounds."""

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import building
from tests.comparing import assert_same_rows, connect, collect_sorted_rows
from tillstar.plans.quality import checks
from tillstar.plans.reports import estimates, queries
from tillstar.plans.social.queries import influencer_rank
from tillstar.sources.tables import read_table


def test_distinct_customers_are_within_five_percent(spark, small_dir):
    exact_counts = connect(small_dir).sql("""
        SELECT sku_brand, date_trunc('month', order_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM order_lines JOIN stored_skus USING (sku_id)
        WHERE total > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL AND sku_brand IS NOT NULL
        GROUP BY sku_brand, ROLLUP (month)""")
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    assert {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            queries.approx_distinct_customers(spark, small_dir)
        )
    } == expected


def test_quantiles_are_within_rank_error_bound(spark, small_dir):
    monthly_values = connect(small_dir).sql("""
        SELECT date_trunc('month', order_date)::DATE, list(value ORDER BY value) FROM (
            SELECT order_id, customer_id, order_date, coalesce(sum(sales), 0) AS value FROM order_lines
            WHERE total > 0 AND COLUMNS('order_id|customer_id|order_date') IS NOT NULL GROUP BY ALL)
        GROUP BY 1 ORDER BY 1""")
    quantiles = collect_sorted_rows(
        queries.approx_order_value_quantiles(spark, small_dir)
    )
    for (month, values), estimate in zip(
        monthly_values.fetchall(), quantiles, strict=True
    ):
        assert estimate[:2] == (month, len(values))
        for probability, value in zip((0.5, 0.9, 0.99), estimate[2:]):
            ranks = [
                rank
                for rank, order_value in enumerate(values, 1)
                if order_value == value
            ]
            assert (
                min(abs(rank - probability * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_best_sellers_have_no_false_negatives(spark, small_dir):
    exact_counts = connect(small_dir).sql(
        """
        SELECT date_trunc('quarter', order_date)::DATE AS quarter, sku_id, count(*),
               sum(count(*)) OVER (PARTITION BY quarter)
        FROM order_lines WHERE total > 0 AND sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""
    )
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_best_sellers(spark, small_dir))
    }
    for quarter, sku, line_count, total in exact_counts.fetchall():
        if (quarter, sku) in reported:
            assert line_count >= 0.004 * total
            assert reported.pop((quarter, sku)) == (
                pytest.approx(line_count, abs=0.001 * total),
                total,
            )
        else:
            assert line_count < 0.005 * total
    assert not reported


def test_error_bounds_hold_when_input_far_exceeds_sketch_size(spark):
    """Use 200,000 orders with distinct values: one SKU is in 0.5% of them, one in 0.39%, and the rest appear once each."""
    sku_expr = "CASE WHEN id % 200 = 0 THEN 'above' WHEN id % 256 = 1 THEN 'below' ELSE string(id) END AS sku_id"
    base_df = spark.range(200_000).selectExpr(
        "string(id) AS order_id", "int(id * 7919 % 200000) AS sales", sku_expr
    )
    lines_df = base_df.selectExpr(
        "*", "'ann' AS customer_id", "DATE '2024-03-05' AS order_date", "1 AS total"
    )
    expected_quantiles = [
        pytest.approx(probability * 200_000, abs=0.002 * 200_000)
        for probability in (0.5, 0.9, 0.99)
    ]
    assert (
        list(estimates.estimate_order_value_quantiles(lines_df).first()[2:])
        == expected_quantiles
    )
    best_sellers = collect_sorted_rows(
        estimates.estimate_best_sellers(lines_df), "sku_id", "estimated_lines"
    )
    assert best_sellers == [("above", pytest.approx(1000, abs=0.001 * 200_000))]


def test_spelling_collisions_match_python_reference(spark, tiny_dir):
    names = [
        "René",
        "Rene\N{COMBINING ACUTE ACCENT}",
        "RENE",
        "rene ",
        "ฟ้า",
        "ฟา",
        "İx",
        "ix",
        "ix",
        "ΑΣ",
        "ας",
        "",
    ]
    edge_cases_df = building.lines(
        spark, *[{"customer_id": name} for name in [*names, None]]
    )
    lines_df = read_table(spark, tiny_dir, "order_lines").union(edge_cases_df)
    groups = defaultdict(Counter)
    for row in lines_df.collect():
        for column in ("order_id", "customer_id", "sku_id"):
            if row[column] is not None:
                decomposed = unicodedata.normalize("NFD", row[column])
                base_chars = [
                    char for char in decomposed if not 0x300 <= ord(char) <= 0x36F
                ]
                groups[column, "".join(base_chars).lower()][row[column]] += 1
    expected = [
        (column, spelling, count, max(sorted(group), key=group.get))
        for (column, _), group in groups.items()
        if len(group) > 1
        for spelling, count in group.items()
    ]
    assert_same_rows(checks.find_key_spelling_collisions(lines_df), expected)


def test_influencer_rank_matches_closed_form_pagerank(spark, tiny_dir):
    scraped_posts = collect_sorted_rows(
        read_table(spark, tiny_dir, "scraped_posts"), "influencer", "caption"
    )
    captions = {(name, caption) for name, caption in scraped_posts if name}
    names = sorted({name for name, _ in captions})
    adjacency = np.zeros((len(names), len(names)))
    for author, caption in captions:
        tokens = re.split("[ \t\n\r\f\v]", caption or "")
        adjacency[names.index(author)] += [
            name != author and f"@{name}" in tokens for name in names
        ]
    transition = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition = transition / transition.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition.T, np.full(len(names), 0.15 / len(names))
    )
    expected = zip(
        names,
        (adjacency > 0).sum(axis=0),
        [pytest.approx(score, rel=1e-3) for score in scores],
    )
    assert collect_sorted_rows(influencer_rank(spark, tiny_dir)) == list(expected)
