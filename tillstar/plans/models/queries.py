"""Run the models on a directory of tables. The default dates hold out the last weeks or months for validation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.models import (
    attribution,
    brands,
    customer_value,
    recommendations,
    returns,
    segments,
    topics,
)
from tillstar.sources.tables import read_table, read_tables


def return_risk(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the return probability of each line from ``since`` onward, alongside the actual outcome."""
    return returns.predict_return_risk(
        *read_tables(spark, data_dir, "order_lines", "stored_skus"), since
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_table(spark, data_dir, "order_lines"), as_of)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast each customer's purchase probability and sales for the quarter from ``start``, alongside actuals."""
    return customer_value.forecast_customer_value(
        read_table(spark, data_dir, "order_lines"), start
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend ten SKUs per customer, excluding those they purchased prior to ``before``."""
    return recommendations.recommend_skus(
        read_table(spark, data_dir, "order_lines"), before
    )


def missing_brand_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a brand for each product row that is missing one."""
    return brands.suggest_missing_brands(read_table(spark, data_dir, "product_sheet"))


def caption_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each scraped post."""
    return topics.assign_caption_topics(read_table(spark, data_dir, "scraped_posts"))


def influencer_sales_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental sales attributable to each influencer's posts."""
    tables = read_tables(spark, data_dir, "scraped_posts", "order_lines", "stored_skus")
    return attribution.attribute_sales_to_influencers(*tables)
