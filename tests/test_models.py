"""Evaluate the models against held-out data, simple baselines and synthetic effects."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import building
from tests.comparing import assert_same_rows, connect, collect_sorted_rows
from tillstar.plans.models import (
    attribution,
    brands,
    queries,
    recommendations,
    returns,
    segments,
    topics,
)
from tillstar.plans.models.customer_value import forecast_customer_value
from tillstar.session import create_small_dataframe
from tillstar.sources.tables import read_table

NEW_YEAR = date(2025, 1, 1)


def test_customer_value_ranks_buyers_and_is_calibrated(spark, small_dir):
    past_spend = connect(small_dir).sql(
        """
        SELECT customer_id, coalesce(sum(sales), 0)::BIGINT AS spent FROM order_lines
        WHERE total > 0 AND customer_id IS NOT NULL AND order_date < '2024-10-01' GROUP BY ALL"""
    )
    scored = (
        queries.customer_value_forecast(spark, small_dir)
        .toPandas()
        .merge(past_spend.df(), how="outer")
    )
    n_pos = scored.bought.sum()
    n_neg = (~scored.bought).sum()
    assert (
        scored.buy_probability.rank()[scored.bought].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg) >= 0.84
    assert scored.buy_probability.sum() == pytest.approx(n_pos, rel=0.25)
    assert scored.expected_sales.sum() == pytest.approx(
        scored.actual_sales.sum(), rel=0.25
    )
    model_sales, baseline_sales = (
        scored.nlargest(len(scored) // 10, column).actual_sales.sum()
        for column in ("expected_sales", "spent")
    )
    assert model_sales > baseline_sales


def test_customer_value_does_not_leak_future_data(spark, tiny_dir):
    cutoff = date(2024, 10, 1)
    lines = read_table(spark, tiny_dir, "order_lines")
    past_lines = lines.where(F.col("order_date") < cutoff)
    with_future = forecast_customer_value(lines, cutoff)
    without_future = forecast_customer_value(past_lines, cutoff)
    assert collect_sorted_rows(
        with_future.drop("bought", "actual_sales")
    ) == collect_sorted_rows(without_future.drop("bought", "actual_sales"))


def test_return_risk_ranks_and_is_calibrated(spark, small_dir):
    scored = queries.return_risk(spark, small_dir).toPandas()
    n_pos = scored.returned.sum()
    n_neg = (~scored.returned).sum()
    roc_auc = (scored.risk.rank()[scored.returned].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert scored.line_id.is_unique and scored.risk.between(0, 1).all()
    assert roc_auc > 0.66
    assert scored.risk.mean() == pytest.approx(scored.returned.mean(), rel=0.2)


def test_return_risk_scores_edge_cases_without_label_leakage(spark):
    training_rows = [{"return_q": i % 2} for i in range(4)]
    edge_case = {
        "order_date": NEW_YEAR,
        "sku_id": None,
        "sales": None,
        "quantity": 0,
        "customer_id": None,
    }
    lines = building.lines(
        spark, *training_rows, edge_case, edge_case | {"return_q": 3}
    )
    (_, _, unreturned_risk), (_, _, returned_risk) = collect_sorted_rows(
        returns.predict_return_risk(lines, building.skus(spark, "s1"), NEW_YEAR)
    )
    assert 0 < unreturned_risk == returned_risk < 1


def test_segments_have_low_within_cluster_variance(spark, small_dir):
    customers = queries.customer_segments(spark, small_dir).toPandas()
    features = np.log1p(customers[segments.RFM_COLUMNS].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.97
    assert (
        distances[np.arange(len(features)), customers.segment].sum()
        < 0.33 * (features**2).sum().sum()
    )


def test_identical_customers_share_a_segment(spark):
    lines = building.lines(spark, {"customer_id": "a"}, {"customer_id": "b"})
    assert collect_sorted_rows(
        segments.segment_customers(lines, NEW_YEAR), "segment"
    ) == [(0,), (0,)]


def test_recommendations_outperform_best_seller_baseline(spark, small_dir):
    purchases = connect(small_dir).sql("""
        SELECT DISTINCT customer_id, sku_id, order_date < '2024-10-01' FROM order_lines
        WHERE total > 0 AND COLUMNS('customer_id|sku_id|order_date') IS NOT NULL""")
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, sku, is_past in purchases.fetchall():
        (history if is_past else holdout)[customer].add(sku)
    buyer_counts = Counter(sku for skus in history.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recs_by_customer = defaultdict(list)
    for customer, *rec in collect_sorted_rows(
        queries.sku_recommendations(spark, small_dir)
    ):
        recs_by_customer[customer].append(rec)
    assert recs_by_customer.keys() == history.keys()
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        positions, skus, scores = zip(*recs)
        assert positions == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(skus) & buyer_counts.keys() - history[customer]) == 10
        hits += len(holdout[customer] & set(skus))
        baseline_hits += len(
            holdout[customer]
            & set([sku for sku in best_sellers if sku not in history[customer]][:10])
        )
    assert hits > 1.2 * baseline_hits


def test_recommends_all_unpurchased_skus_when_few_remain(spark):
    purchases = {"all": "abc", "some": "ab", "": "a"}
    lines = building.lines(
        spark,
        *[
            {"customer_id": customer, "sku_id": sku}
            for customer in purchases
            for sku in purchases[customer]
        ],
    )
    recs = recommendations.recommend_skus(lines, NEW_YEAR)
    assert collect_sorted_rows(recs, "customer_id", "position", "sku_id") == [
        ("", 1, "b"),
        ("", 2, "c"),
        ("some", 1, "c"),
    ]


def test_recommendations_prune_candidates_before_lookup(
    spark, small_tasks, monkeypatch
):
    # Six synthetic groups of twelve SKUs each, with buyer counts from twelve down to one.
    purchases = {
        f"{group} {n}": [f"{group}{sku:02d}" for sku in range(n)]
        for group in "abcdef"
        for n in range(1, 13)
    }
    purchases["guest"] = [
        f"{group}{sku:02d}" for n, group in enumerate("abcdef") for sku in range(n + 1)
    ]
    sales_rows = [
        {"customer_id": customer, "sku_id": sku}
        for customer in purchases
        for sku in purchases[customer]
    ]
    lines = building.lines(spark, *sales_rows, *sales_rows)
    original_lookup = recommendations._looked_up
    captured_args = []
    monkeypatch.setattr(
        recommendations,
        "_looked_up",
        lambda *args: captured_args.extend(args[:2]) or original_lookup(*args),
    )
    recs = collect_sorted_rows(recommendations.recommend_skus(lines, NEW_YEAR, 3))

    candidates, skus = captured_args
    labels, buyer_counts = (
        dict(collect_sorted_rows(skus, "sku_id", column))
        for column in ("label", "buyers")
    )
    assert buyer_counts == Counter(
        sku for history in purchases.values() for sku in history
    )
    total = sum(buyer_counts.values())
    group_sizes = Counter(
        labels[sku] for history in purchases.values() for sku in history
    )
    expected = []
    for customer, history in sorted(purchases.items()):
        label_counts = Counter(labels[sku] for sku in history)
        boosts = {
            label: 1 + 0.5 * label_counts[label] / len(history) / (size / total)
            for label, size in group_sizes.items()
        }
        ranked = sorted(
            (-buyer_counts[sku] / total * boosts[labels[sku]], sku)
            for sku in buyer_counts.keys() - history
        )
        expected += [
            (customer, position, sku, -neg_score)
            for position, (neg_score, sku) in enumerate(ranked[:3], 1)
        ]
    assert recs == expected
    # The guest has 21 candidate positions across seven lists. Those that cannot reach the third-best score are pruned.
    assert (
        max(
            count
            for _, count in candidates.groupBy("customer")
            .agg(F.sum(F.size("free")))
            .collect()
        )
        == 12
    )


def test_recommendations_use_full_history_and_keep_order_as_limit_grows(spark):
    purchases = {"guest": range(2000), "c": [2005, 2006]}
    purchases |= {f"crowd {n}": range(1990, 2005) for n in range(8)} | {
        f"fan {n}": range(2005, 2020) for n in range(6)
    }
    sales_rows = [
        {"customer_id": customer, "sku_id": f"{sku:04d}"}
        for customer in purchases
        for sku in purchases[customer]
    ]
    lines = building.lines(spark, *sales_rows)
    top_3, top_30 = (
        collect_sorted_rows(recommendations.recommend_skus(lines, NEW_YEAR, limit))
        for limit in (3, 30)
    )
    assert top_3 == [rec for rec in top_30 if rec[1] <= 3]
    assert sorted(
        int(sku) for customer, _, sku, _ in top_30 if customer == "guest"
    ) == list(range(2000, 2020))
    # Unpurchased SKUs in the customer's own group rank above the overall best sellers.
    assert [int(sku) for customer, _, sku, _ in top_30 if customer == "c"][:28] == [
        *range(2007, 2020),
        *range(1990, 2005),
    ]


def test_suggested_brands_match_sku_dimension(spark, small_dir):
    known_brands = (
        read_table(spark, small_dir, "stored_skus")
        .where(F.col("sku_brand") != "")
        .select("sku_id", "sku_brand")
    )
    predictions = (
        queries.missing_brand_suggestions(spark, small_dir)
        .join(known_brands, "sku_id")
        .toPandas()
    )
    assert len(predictions) >= 30 and predictions.confidence.between(0, 1).all()
    assert (predictions.suggested_brand == predictions.sku_brand).mean() >= 0.85


def test_uninformative_sku_name_falls_back_to_most_common_brand(spark):
    unbranded = [{"sku_name": "???", "brand": "NA"}, {"sku_name": "", "brand": ""}]
    sheet = building.products(spark, {}, {}, {"brand": "Rare"}, *unbranded)
    assert collect_sorted_rows(brands.suggest_missing_brands(sheet)) == [
        (4, "s1", "???", "Acme", 0.0)
    ]
    assert collect_sorted_rows(
        brands.suggest_missing_brands(sheet.where("row_id = 4"))
    ) == [(4, "s1", "???", None, 0.0)]


def test_topics_align_with_products_mentioned_in_captions(spark, small_dir):
    product_pattern = "cable|earbuds|keyboard|speaker|สายชาร์จ|หูฟัง|คีย์บอร์ด|ลำโพง"
    mentioned_product = F.regexp_extract(
        "caption", rf"(?<!\S)({product_pattern})(?!\S)", 1
    )
    posts = (
        queries.caption_topics(spark, small_dir)
        .withColumn("product", mentioned_product)
        .toPandas()
    )
    expected = connect(small_dir).sql(
        """
        SELECT min(sighting_id) FROM scraped_posts WHERE caption <> '' GROUP BY influencer, caption"""
    )
    assert_same_rows(zip(posts.sighting_id), expected.fetchall())
    product_posts = posts[posts["product"] != ""]
    assert product_posts.groupby("topic")["product"].agg(
        lambda names: names.value_counts().max()
    ).sum() > 0.8 * len(product_posts)


def test_terms_tokenizes_unspaced_thai_and_drops_noise(spark):
    caption = F.lit(
        "คุณภาพดีราคาถูกมาก @someone Fast #CABLE X200 https://shop.example/a wor… See more"
    )
    long_caption_terms, short_caption_terms = (
        spark.range(1)
        .select(topics.terms(caption), topics.terms(F.lit("ราคาถูกมากok")))
        .first()
    )
    assert long_caption_terms == [
        "คุณภาพ",
        "ดี",
        "ราคา",
        "ถูก",
        "มาก",
        "fast",
        "cable",
    ] and short_caption_terms == ["ราคา", "ถูก", "มาก", "ok"]


def test_every_post_gets_a_topic_with_large_vocabulary(spark):
    terms = map("".join, product("abcdefghijklmnop", repeat=4))
    captions = [" ".join(islice(terms, 256)) for _ in range(256)]
    rows = [
        (sighting_id, caption, "al", "", building.DEFAULT_TIMESTAMP)
        for sighting_id, caption in enumerate(captions)
    ]
    assigned = topics.assign_caption_topics(
        create_small_dataframe(spark, rows, building.SIGHTINGS_SCHEMA), topics=2
    )
    assert assigned.where("topic >= 0 AND topic_terms <> ''").count() == 256


def test_no_topic_is_assigned_with_too_few_captions(spark):
    rows = [
        (1, "hello", None, None, building.DEFAULT_TIMESTAMP),
        (2, None, "al", "", building.DEFAULT_TIMESTAMP),
    ]
    sightings = create_small_dataframe(spark, rows, building.SIGHTINGS_SCHEMA)
    assert collect_sorted_rows(topics.assign_caption_topics(sightings)) == [
        (1, None, "hello", topics.NO_TOPIC, "")
    ]


def test_attribution_recovers_uplift_and_controls_for_campaigns_and_discounts(spark):
    """Three posts coincide with a shop-wide campaign: one doubles sales, one has no effect, one overlaps a discount."""
    post_date, sales_rows = date(2024, 6, 1), []
    for offset in range(-60, 60):
        is_exposed = 0 <= offset < 7
        for sku in ("moved", "riding", "cut", *map(str, range(30))):
            line = {"sku_id": sku, "order_date": post_date + timedelta(offset)}
            sales_rows += (
                [line]
                * (3 if is_exposed else 1)
                * (2 if is_exposed and sku == "moved" else 1)
            )
            sales_rows += [line | {"sales": 50}] * (
                5 if is_exposed and sku == "cut" else 0
            )
    random.Random(1).shuffle(sales_rows)
    mentioned_skus = ["moved", "riding", "cut"]
    posts = [
        (sighting_id, f"buy {sku}!", sku, str(post_date), building.DEFAULT_TIMESTAMP)
        for sighting_id, sku in enumerate(mentioned_skus * 2)
    ]
    effects = attribution.attribute_sales_to_influencers(
        create_small_dataframe(spark, posts, building.SIGHTINGS_SCHEMA),
        building.lines(spark, *sales_rows),
        building.skus(spark, *mentioned_skus),
    )
    true_uplift = 7 * 3 * 100
    # The discounted price never occurs without the post, so the two effects are confounded.
    uplifts = {"cut": None, "moved": true_uplift, "riding": 0}
    expected = [
        (influencer, 1, pytest.approx(uplift, abs=true_uplift / 20))
        for influencer, uplift in uplifts.items()
    ]
    assert (
        collect_sorted_rows(effects, "influencer", "mentions", "extra_sales")
        == expected
    )


def test_attribution_works_without_control_skus_and_returns_null_when_not_estimable(
    spark,
):
    post_date = date(2024, 6, 1)
    days = {offset: post_date + timedelta(offset) for offset in range(-60, 60)}
    sales_rows = [
        {"sku_id": sku, "order_date": day}
        for sku in ("moved", "other")
        for day in days.values()
    ]
    sales_rows += [
        {"sku_id": "moved", "order_date": days[offset]} for offset in range(7)
    ] * 4
    posts = [
        ("star", "moved", post_date),
        ("early", "other", days[-30]),
        ("ancient", "other", date(2020, 1, 1)),
    ]
    rows = [
        (sighting_id, sku, influencer, str(day), building.DEFAULT_TIMESTAMP)
        for sighting_id, (influencer, sku, day) in enumerate(posts)
    ]
    sightings = create_small_dataframe(spark, rows, building.SIGHTINGS_SCHEMA)
    skus = building.skus(spark, "moved", "other")
    effects = attribution.attribute_sales_to_influencers(
        sightings, building.lines(spark, *sales_rows), skus
    )
    out_of_range, no_uplift, with_uplift = effects.orderBy("influencer").collect()
    assert out_of_range[1:] == (1, 7, 0, None, None, None, None)
    assert with_uplift.estimated_days == 7 and with_uplift.extra_sales == pytest.approx(
        2800, rel=0.02
    )
    assert (
        no_uplift.extra_sales == pytest.approx(0, abs=100)
        and 0 < no_uplift.standard_error < with_uplift.standard_error < 1000
    )
