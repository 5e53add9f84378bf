"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tillstar.llm import queries, sql, urls
from tillstar.session import create_small_dataframe

LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(spark, seeds):
    """Generate one labelled URL per seed. Blocked URLs have a random hex host or a long tracking query string."""
    rows = []
    for seed in seeds:
        rng, url_type = random.Random(seed), seed % 4
        host = f"{rng.getrandbits(48):x}" if url_type == 0 else generate_text(seed, 1)
        query = "&".join(
            f"p{n}={rng.randrange(99)}"
            for n in range(rng.randint(4, 7) if url_type == 1 else seed % 3)
        )
        rows.append(
            (
                f"https://{host}.{rng.choice(['test', 'example'])}/{generate_text(-seed, 1)}?{query}",
                url_type < 2,
            )
        )
    return create_small_dataframe(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = create_small_dataframe(
        spark, [(None, True), ("", False), ("https://a.test/", None)], LABELLED_SCHEMA
    )
    return urls.fit_url_model(
        with_conflicting_columns(
            make_labelled_urls(spark, range(800)).union(edge_cases_df)
        ),
        max_examples=500,
        trees=3,
    )


def test_url_rules_match_reference_sql(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert_matches_sql(
        verdicts_df.drop("verdict", "risk"), sql.URL_RULE_MATCHES, small_dir
    )
    model_verdicts = collect_sorted_rows(
        verdicts_df.filter("rule IS NULL")
        .select(F.col("host").contains("-"), "verdict")
        .distinct()
    )
    assert model_verdicts == [(False, "allow"), (True, "block")]


def test_model_accuracy_on_held_out_urls(spark, model):
    verdicts_df = urls.filter_urls(make_labelled_urls(spark, range(1000, 1400)), model)
    assert (
        verdicts_df.agg(
            F.avg((F.col("blocked") == (F.col("verdict") == "block")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/x?y#z": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "x://É.net/fr/\nmore": ("É.net", "/fr/\nmore", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    block_all_model = urls.fit_url_model(
        create_small_dataframe(spark, [("a", True)], LABELLED_SCHEMA)
    )
    verdicts_df = urls.filter_urls(
        create_small_dataframe(spark, zip(cases), "url string"),
        block_all_model,
        queries.URL_RULES,
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in verdicts_df.collect()
    } == cases


def test_lexical_features_match_hand_computed_values(spark):
    url = F.lit("http://aa-1.bb/x/y/?p=1&q=%20#&")
    features = urls.lexical_features(
        url, urls.extract_host(url), urls.extract_path(url)
    )
    row = (
        spark.range(1)
        .withColumns(features | {"even": urls.entropy(F.lit("aabbccdd"))})
        .first()
    )
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.escapes,
    ) == (31, 2, 2, 2, 1)
    assert (row.digit_ratio, row.even) == pytest.approx((4 / 31, 2))


def test_every_edge_case_row_gets_a_verdict(spark, model, as_if_huge):
    input_urls = [
        None,
        "",
        "://",
        "https://a.test/" + "x/" * 200_000,
        *["https://same.unseen/"] * 50,
    ]
    rows = urls.filter_urls(
        with_conflicting_columns(
            create_small_dataframe(spark, zip(input_urls), "url string")
        ),
        model,
    ).collect()
    assert len(rows) == len(input_urls)
    assert all(
        row.verdict in ("allow", "block")
        and 0 <= row.risk <= 1
        and row.features == "theirs"
        for row in rows
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = create_small_dataframe(spark, [], LABELLED_SCHEMA)
    assert urls.filter_urls(empty_df, urls.fit_url_model(empty_df)).count() == 0
