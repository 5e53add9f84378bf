"""Compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tillstar.operators import graphs, itemsets, keys, matching, ranking, timelines
from tillstar.session import create_small_dataframe


@pytest.fixture
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize(
    ("existing", "passing"), [([], [1, 2, None]), ([1], [2]), ([1, None], [])]
)
def test_exclude_seen_values_follows_not_in_semantics(spark, existing, passing):
    incoming, existing = (
        create_small_dataframe(spark, zip(values), "id int")
        for values in ([1, 2, None], existing)
    )
    assert collect_sorted_rows(
        keys.exclude_seen_values(incoming, existing, ["id"])
    ) == list(zip(passing))


def test_seen_values_match_per_column_and_new_keys_match_on_composite_key(spark):
    existing = create_small_dataframe(
        spark, [("A", "ann")], "id string, customer string"
    )
    incoming = create_small_dataframe(
        spark, [("B", "ann"), ("C", "bo")], existing.schema
    )
    assert collect_sorted_rows(
        keys.exclude_seen_values(incoming, existing, existing.columns)
    ) == [("C", "bo")]
    assert collect_sorted_rows(
        keys.filter_new_keys(incoming, existing, existing.columns)
    ) == collect_sorted_rows(incoming)


def test_running_totals_span_range_partitions(spark, many_ranges):
    rows = sorted(
        ((i * 7 % 11 - 3, i) for i in range(200)), key=lambda row: (-row[0], row[1])
    )
    df = create_small_dataframe(spark, rows, "amount int, id int")
    totals = ranking.with_running_totals(
        df, [F.desc("amount"), "id"], {"sum": F.col("amount")}
    )
    running_sums = list(accumulate(amount for amount, _ in rows))
    assert_same_rows(
        totals,
        [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(rows, running_sums)
        ],
    )


def test_lower_counts_with_ties(spark, as_if_huge):
    values = [0] * 30 + [i % 17 for i in range(60)]
    df = create_small_dataframe(spark, zip(values), "v int")
    counts = ranking.with_lower_counts(df, {"up": F.col("v"), "down": -F.col("v")})
    assert_same_rows(
        counts,
        [
            (v, sum(w < v for w in values), sum(w > v for w in values), 90)
            for v in values
        ],
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 40)],
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    expected = [
        *[(node, 100) for node in range(101, 200)],
        *[(node, 10) for node in [*range(11, 40), 50]],
        (2, 1),
    ]
    assert_same_rows(
        graphs.connected_components(
            create_small_dataframe(spark, edges, "a int, b int")
        ),
        expected,
    )


def test_page_rank_converges_to_exact_solution(spark):
    """The graph has a hub, dangling nodes, and a cycle with no outgoing edges (a rank sink)."""
    rng, num_nodes = random.Random(2), 60
    weights = {
        (rng.randrange(30), rng.choice([0, rng.randrange(50)])): rng.randint(1, 5)
        for _ in range(80)
    }
    weights |= {(0, 57): 1, (57, 58): 1, (58, 57): 2}
    transitions = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        transitions[edge] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges = create_small_dataframe(
        spark,
        [(*edge, weights[edge]) for edge in weights],
        "source long, target long, weight int",
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            graphs.page_rank(spark.range(num_nodes).toDF("node"), edges)
        )
    ]
    assert scores == pytest.approx(expected, rel=1e-3) and sum(scores) == pytest.approx(
        1
    )


@pytest.mark.parametrize("listed_size", [100, 4])
def test_frequent_itemsets_with_large_baskets(spark, listed_size):
    rng = random.Random(3)
    baskets = [rng.sample(range(12), rng.randint(1, 4)) for _ in range(60)]
    baskets += [rng.sample(range(20), size) for size in (20, 17, 12, 12, 9, 6, 5)]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2 + [(None, 1), (1, None)]
    basket_items = itemsets.Baskets.of(
        create_small_dataframe(spark, rows, "basket int, item int"), "basket", "item"
    )
    actual = itemsets.frequent_itemsets(
        basket_items, min_baskets=3, max_size=4, listed_size=listed_size
    )
    assert_same_rows(
        actual,
        [(list(subset), count) for subset, count in counts.items() if count >= 3],
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_baskets(spark):
    """Enumerating every pair in the two large baskets would produce ten billion rows."""
    large_baskets = spark.range(200_000).select(
        (F.col("id") % 2).alias("basket"), F.floor(F.col("id") / 2).alias("item")
    )
    single_item_baskets = spark.range(100_000).select(F.col("id") + 10, "id")
    df = large_baskets.union(single_item_baskets).union(
        create_small_dataframe(spark, [(5, 7), (5, 8)], large_baskets.schema)
    )
    assert collect_sorted_rows(
        itemsets.frequent_pairs(itemsets.Baskets.of(df, "basket", "item"), 3)
    ) == [(7, 8, 3)]


def test_matching_prefixes(spark, as_if_huge):
    rng = random.Random(4)
    texts = [
        (
            n,
            rng.choice("ab"),
            "".join(rng.choices("xก😀", [30, 1, 1], k=rng.randint(0, 90))),
        )
        for n in range(60)
    ]
    prefixes = {
        (key, text[: rng.choice([0, 3, 7, 8, 9, 63, 64, 65, 90])])
        for _, key, text in texts
    }
    matched = matching.with_matching_prefixes(
        create_small_dataframe(spark, texts, "id int, key string, text string"),
        "text",
        create_small_dataframe(
            spark, [*prefixes, *prefixes], "key string, stem string"
        ),
        ["key"],
    )
    expected = [
        (n, text[:end])
        for n, key, text in texts
        for end in range(len(text))
        if (key, text[:end]) in prefixes
    ]
    assert_same_rows(matched.select("id", "stem"), expected)


@pytest.mark.parametrize("max_listed", [100, 0])
def test_contained_phrases(spark, max_listed):
    texts = ["abcabc de\nf", "😀ก้า", "", None, "abcd"]
    phrases = ["a", "abca", "abcabc d", "abcd", "abcde", "e\nf", "😀ก", "", None, "a"]
    df = create_small_dataframe(spark, enumerate(texts), "id int, text string")
    actual = matching.with_contained_phrases(
        df,
        "text",
        create_small_dataframe(spark, zip(phrases), "phrase string"),
        max_listed,
    )
    assert_same_rows(
        actual,
        [
            (n, p)
            for n, text in enumerate(texts)
            for p in set(phrases)
            if text and p and p in text
        ],
    )


def test_validity_intervals_span_range_partitions(spark, many_ranges):
    """A hot key fills most partitions; its value changes often, then stays constant across several partitions."""
    timeline = {
        "hot": [*random.Random(6).choices("ab", k=100), *"a" * 120, "b"],
        "once": ["a"],
        "twice": ["a", "a"],
    }
    rows = [
        (key, time, value)
        for key, values in timeline.items()
        for time, value in enumerate(values)
    ]
    expected = []
    for key, values in timeline.items():
        starts = [
            next(run) for _, run in groupby(range(len(values)), values.__getitem__)
        ]
        intervals = enumerate(zip(starts, [*starts[1:], None]), 1)
        expected += [
            (key, version, values[start], start, end)
            for version, (start, end) in intervals
        ]
    df = create_small_dataframe(spark, rows, "key string, time int, value string")
    assert_same_rows(
        timelines.build_validity_intervals(df, ["key"], "time", "value"), expected
    )


def test_nearest_in_time(spark, many_ranges):
    """Timestamps span a daylight saving transition and fall on whole hours, so ties are common."""
    rng = random.Random(5)

    def random_timestamp() -> datetime:
        return datetime(2024, 9, 4) + timedelta(hours=rng.randrange(200))

    probes = [(rng.choice("abc"), random_timestamp()) for _ in range(200)]
    candidates = [
        (rng.choice("aaaaab"), random_timestamp(), row_id) for row_id in range(40)
    ]
    nearest = timelines.match_nearest_in_time(
        create_small_dataframe(spark, probes, "key string, at timestamp_ntz"),
        create_small_dataframe(
            spark, candidates, "key string, at timestamp_ntz, id int"
        ),
        ["key"],
        "at",
        "id",
    )
    expected = {
        (
            key,
            ts,
            min(
                [
                    (abs(ts - other_ts), row_id)
                    for other_key, other_ts, row_id in candidates
                    if other_key == key
                ],
                default=(0, None),
            )[1],
        )
        for key, ts in probes
    }
    assert_same_rows(nearest, expected)
