"""Entry points that run the social jobs and reports on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.social import influence, pages, posts
from tillstar.sources import pages as web_pages
from tillstar.sources.markup import Selector
from tillstar.sources.store import Store
from tillstar.sources.tables import read_table, read_tables

SHOP_KEYWORD = "velquo"
PARAGRAPH = Selector("p")
ARTICLE_BODY = Selector("body")
ARTICLE_FIELDS = {
    "heading": Selector("h1"),
    "ad": Selector("div", "ad"),
    "highlight": Selector("b"),
    "footer": Selector("footer"),
}


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts from the stored search pages into a scratch store and read them back."""
    store = Store.scratch(spark, "posts")
    pages.load_posts(store, read_table(spark, data_dir, "search_pages"))
    return store.read("posts")


def count_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts on each search page."""
    return pages.count_posts(read_table(spark, data_dir, "search_pages"))


def find_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unexpanded "See more" buttons in the search pages."""
    return pages.find_truncated(read_table(spark, data_dir, "search_pages"))


def distinct_created_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``created`` labels of all posts in the search pages."""
    return pages.get_distinct_values(
        read_table(spark, data_dir, "search_pages"), "created"
    )


def explode_elements(
    spark: SparkSession, data_dir: str, selector: Selector = PARAGRAPH
) -> DataFrame:
    """Return one row per matching element in the general web pages, with its text."""
    return web_pages.explode_elements(read_table(spark, data_dir, "pages"), selector)


def extract_records(
    spark: SparkSession,
    data_dir: str,
    container: Selector = ARTICLE_BODY,
    fields: Mapping[str, Selector] = ARTICLE_FIELDS,
) -> DataFrame:
    """Extract one record per container element in the general web pages."""
    return web_pages.extract_records(
        read_table(spark, data_dir, "pages"), container, fields
    )


def search_posts(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SHOP_KEYWORD,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the scraped posts that mention a keyword and were created in a date range."""
    return posts.search_posts(
        read_table(spark, data_dir, "scraped_posts"), keyword, start, end
    )


def search_page_posts(
    spark: SparkSession,
    data_dir: str,
    keyword: str = SHOP_KEYWORD,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Search posts in the stored pages by keyword and date range, parsing both absolute and relative date labels."""
    return pages.search_page_posts(
        read_table(spark, data_dir, "search_pages"), keyword, start, end
    )


def resolve_post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scrape record's ``created`` label to a date."""
    return posts.resolve_post_dates(read_table(spark, data_dir, "scraped_posts"))


def restore_cut_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the full text of truncated captions from other scrape records."""
    return posts.restore_truncated_captions(
        read_table(spark, data_dir, "scraped_posts")
    )


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags for each month."""
    return posts.hashtag_trends(read_table(spark, data_dir, "scraped_posts"))


def influencer_activity(
    spark: SparkSession, data_dir: str, keyword: str = SHOP_KEYWORD
) -> DataFrame:
    """Rank influencers by how many of their posts mention a keyword."""
    return influence.influencer_activity(
        read_table(spark, data_dir, "scraped_posts"), keyword
    )


def influencer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score influencers by PageRank over the @mention graph."""
    return influence.influencer_rank(read_table(spark, data_dir, "scraped_posts"))


def brand_buzz_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly mentions and sales for each brand."""
    return influence.brand_buzz_and_sales(
        *read_tables(spark, data_dir, "scraped_posts", "order_lines", "stored_skus")
    )


def post_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a SKU's units sold in the week before and the week after posts that mention it."""
    return influence.post_sales_lift(
        *read_tables(spark, data_dir, "scraped_posts", "order_lines", "stored_skus")
    )
