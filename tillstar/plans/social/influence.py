"""Influencer activity, mention rankings and the sales impact of social posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start, week_start
from tillstar.functions.text import handles, extract_id_tokens, lower, mentions
from tillstar.operators.graphs import page_rank
from tillstar.operators.matching import with_contained_phrases
from tillstar.operators.ranking import with_lower_counts
from tillstar.operators.skew import skew_safe_join
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.plans.reports.products import daily_units
from tillstar.plans.reports.star import join_sku_dimension
from tillstar.plans.social.posts import get_dated_posts
from tillstar.session import materialize


def influencer_activity(scraped_posts: DataFrame, keyword: str) -> DataFrame:
    """Count posts and active months per named influencer, ranked by posts mentioning ``keyword``. Ties share a rank."""
    activity = (
        get_dated_posts(scraped_posts.filter(F.col("influencer") != ""))
        .groupBy("influencer")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(mentions(F.col("caption"), keyword)).alias("keyword_posts"),
            F.min("posted_on").alias("first_post"),
            F.max("posted_on").alias("last_post"),
            F.count_distinct(month_start("posted_on")).alias("active_months"),
        )
    )
    ranked = with_lower_counts(
        materialize(activity), {"ahead": -F.col("keyword_posts")}
    )
    return ranked.select(*activity.columns, (F.col("ahead") + 1).alias("keyword_rank"))


def influencer_rank(scraped_posts: DataFrame) -> DataFrame:
    """Compute each influencer's PageRank ``score`` and in-degree (``mentioned_by``) in the @mention graph.

    Each edge is weighted by the number of the author's distinct captions that contain the mention.
    """
    captions = scraped_posts.filter(F.col("influencer") != "").select(
        F.col("influencer").alias("source"), "caption"
    )
    nodes = materialize(captions.select(F.col("source").alias("node")).distinct())
    mention_counts = (
        captions.filter(F.col("caption").contains("@"))
        .distinct()
        .select("source", F.explode(handles(F.col("caption"))).alias("target"))
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    edges = materialize(
        skew_safe_join(
            materialize(mention_counts), nodes.toDF("target"), ["target"], "left_semi"
        )
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("mentioned_by")
    )
    ranked = (
        page_rank(nodes, edges)
        .join(in_degrees, "node", "left")
        .fillna(0, "mentioned_by")
    )
    return ranked.select(F.col("node").alias("influencer"), "mentioned_by", "score")


def brand_buzz_and_sales(
    scraped_posts: DataFrame, lines: DataFrame, skus: DataFrame
) -> DataFrame:
    """Aggregate post mentions (case-insensitive), distinct authors and paid sales by brand and week."""
    branded_skus = skus.filter(F.col("sku_brand") != "")
    brands = (
        branded_skus.select("sku_brand")
        .distinct()
        .withColumn("phrase", lower(F.col("sku_brand")))
    )
    posts = get_dated_posts(scraped_posts).withColumn(
        "caption", lower(F.col("caption"))
    )
    weekly_mentions = (
        with_contained_phrases(posts, "caption", brands)
        .groupBy("phrase", week_start("posted_on").alias("week_start"))
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct(F.nullif("influencer", F.lit(""))).alias("influencers"),
        )
        .join(brands, "phrase")
        .drop("phrase")
    )
    weekly_sales = (
        join_sku_dimension(
            filter_positive_total(lines, "order_date"), branded_skus, "sku_brand"
        )
        .groupBy("sku_brand", week_start("order_date").alias("week_start"))
        .agg(F.sum("sales").alias("gross_sales"))
    )
    return weekly_mentions.join(
        weekly_sales, ["sku_brand", "week_start"], "full"
    ).fillna(0)


def extract_sku_mentions(scraped_posts: DataFrame, skus: DataFrame) -> DataFrame:
    """Return one row per dated post and known SKU in its caption: ``sku_id``, ``influencer``, ``posted_on``."""
    tokens = get_dated_posts(scraped_posts).select(
        F.explode(extract_id_tokens(F.col("caption"))).alias("sku_id"),
        "influencer",
        "posted_on",
    )
    return join_sku_dimension(tokens, skus, how="left_semi")


def post_sales_lift(
    scraped_posts: DataFrame, lines: DataFrame, skus: DataFrame, days: int = 7
) -> DataFrame:
    """Compare a SKU's units sold in the ``days`` before each mention date with the ``days`` starting on that date."""
    sku_mentions = materialize(
        extract_sku_mentions(scraped_posts, skus)
        .groupBy("sku_id", "posted_on")
        .agg(F.count("*").alias("posts"))
    )
    mentioned_sku_lines = join_sku_dimension(
        lines, sku_mentions.select("sku_id").distinct(), how="left_semi"
    )
    units_sold = daily_units(mentioned_sku_lines).withColumnRenamed(
        "order_date", "posted_on"
    )

    def sum_units(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("sku_id")
            .orderBy(F.unix_date("posted_on"))
            .rangeBetween(start_offset, end_offset)
        )
        return F.coalesce(F.sum("units").over(window), F.lit(0))

    return (
        sku_mentions.unionByName(units_sold, allowMissingColumns=True)
        .withColumns(
            {
                "units_before": sum_units(-days, -1),
                "units_after": sum_units(0, days - 1),
            }
        )
        .dropna(subset="posts")
        .withColumn("lift", F.try_divide("units_after", "units_before"))
        .drop("units")
    )
