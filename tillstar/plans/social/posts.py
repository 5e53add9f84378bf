"""Transformations on scraped posts.

Each input row is one scrape record (``sighting_id``). A post has no ID of its own and may be scraped several times.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.cells import parse_iso_date
from tillstar.functions.dates import month_index, month_start
from tillstar.functions.labels import absolute_label_date, parse_relative_date
from tillstar.functions.text import hashtags, mentions
from tillstar.operators.matching import with_matching_prefixes
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.skew import skew_safe_join
from tillstar.operators.timelines import match_nearest_in_time
from tillstar.plans.social.pages import SEE_MORE_MARKERS
from tillstar.session import materialize

TRUNCATION_SUFFIXES = tuple(f"… {marker}" for marker in SEE_MORE_MARKERS)


def get_dated_posts(scraped_posts: DataFrame) -> DataFrame:
    """Return distinct (``influencer``, ``caption``, ``posted_on``) rows from records with a YYYY-MM-DD label."""
    posts = scraped_posts.select(
        "influencer", "caption", parse_iso_date(F.col("created")).alias("posted_on")
    )
    return posts.dropna(subset="posted_on").distinct()


def search_posts(
    scraped_posts: DataFrame, keyword: str, start: date, end: date
) -> DataFrame:
    """Return the records that mention ``keyword`` and have a YYYY-MM-DD label from ``start`` to ``end``."""
    dated = scraped_posts.select(
        "sighting_id",
        parse_iso_date(F.col("created")).alias("posted_on"),
        "influencer",
        "caption",
    )
    return dated.filter(
        F.col("posted_on").between(start, end) & mentions(F.col("caption"), keyword)
    ).distinct()


def resolve_post_dates(scraped_posts: DataFrame) -> DataFrame:
    """Parse each record's label into ``posted_on`` and classify it as ``absolute``, ``relative`` or ``unknown``."""
    label = F.col("created")
    dates_by_kind = {
        "absolute": absolute_label_date(label),
        "relative": parse_relative_date(label, F.col("captured_at")),
    }
    label_kind = F.coalesce(
        *[F.when(F.col(name).isNotNull(), name) for name in dates_by_kind],
        F.lit("unknown"),
    )
    return (
        scraped_posts.select("sighting_id", "created", "captured_at")
        .distinct()
        .withColumns(dates_by_kind)
        .select(
            "sighting_id",
            "created",
            label_kind.alias("label_kind"),
            F.coalesce(*dates_by_kind).alias("posted_on"),
        )
    )


def restore_truncated_captions(scraped_posts: DataFrame) -> DataFrame:
    """Prefix-match each caption truncated at "See more" to the same author's full caption captured nearest in time."""
    caption = F.col("caption")
    prefixes = [
        F.when(
            caption.endswith(suffix), F.left(caption, F.length(caption) - len(suffix))
        )
        for suffix in TRUNCATION_SUFFIXES
    ]
    posts = scraped_posts.withColumn("stem", F.coalesce(*prefixes))
    truncated = materialize(
        posts.dropna(subset="stem")
        .select("sighting_id", "influencer", "stem", "captured_at")
        .distinct()
    )
    untruncated = (
        posts.filter(F.col("stem").isNull())
        .dropna(subset=["influencer", "caption"])
        .select(
            F.col("sighting_id").alias("source_id"),
            "influencer",
            "caption",
            "captured_at",
        )
    )

    join_keys = ["influencer", "stem"]
    full_captions = untruncated.withColumn("full_caption", caption)
    candidates = materialize(
        with_matching_prefixes(full_captions, "caption", truncated, ["influencer"])
    )
    nearest_matches = match_nearest_in_time(
        truncated, candidates, join_keys, "captured_at", "source_id"
    )
    source_captions = candidates.select("source_id", "full_caption").distinct()
    matched_captions = skew_safe_join(nearest_matches, source_captions, ["source_id"])
    restored = skew_safe_join(
        truncated, matched_captions, [*join_keys, "captured_at"], "left"
    )
    return restored.select("sighting_id", "source_id", "full_caption")


def hashtag_trends(scraped_posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` hashtags by post count, along with their count for the previous month."""
    post_hashtags = get_dated_posts(scraped_posts).select(
        month_start("posted_on").alias("post_month"),
        F.explode(hashtags(F.col("caption"))).alias("hashtag"),
    )
    previous_month_window = (
        Window.partitionBy("hashtag")
        .orderBy(month_index("post_month"))
        .rangeBetween(-1, -1)
    )
    monthly_counts = (
        post_hashtags.groupBy("post_month", "hashtag")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "previous_posts",
            F.coalesce(F.sum("posts").over(previous_month_window), F.lit(0)),
        )
    )
    top_hashtags = top_n_per_group(
        monthly_counts, ["post_month"], [F.desc("posts"), "hashtag"], top_n
    )
    return top_hashtags.select(
        "post_month", "position", "hashtag", "posts", "previous_posts"
    )
