"""The post archive, deduplicated across scrapes to one row per post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.incremental.merging import (
    append_new_deliveries,
    collect_distinct_months,
    upsert_months,
)
from tillstar.sources.store import Store

# The site exposes no post ID, so the author and exact caption form the natural key.
POST_KEY = ["influencer", "caption"]


def merge_post_archive(store: Store, sightings: DataFrame, load: int) -> None:
    """Merge one scrape into ``post_archive``, dropping sightings without a caption.

    The archive is partitioned by the month of ``first_seen``. Scrapes mostly contain recent posts, so
    old partitions are searched by key but rarely rewritten.
    """
    captioned = sightings.filter(F.col("caption") != "").fillna("", "influencer")
    with store.change() as txn:
        if not txn.claim_load("post_archive", load):
            return
        new_sightings = append_new_deliveries(
            txn, "post_sightings", captioned, "sighting_id", "captured_at"
        )
        updates = new_sightings.select(
            *POST_KEY,
            "created",
            F.col("captured_at").alias("first_seen"),
            F.col("captured_at").alias("last_seen"),
            F.lit(1).alias("sightings"),
            F.col("sighting_id").alias("last_sighting_id"),
        )
        matched_posts = txn.read("post_archive", updates.schema).join(
            new_sightings.select(*POST_KEY).distinct(), POST_KEY
        )
        months = collect_distinct_months(
            matched_posts.select("first_seen").union(updates.select("first_seen")),
            "first_seen",
        )
        upsert_months(
            txn, "post_archive", updates, "first_seen", months, _merge_sightings
        )


def _merge_sightings(rows: DataFrame) -> DataFrame:
    recency_key = F.struct("last_seen", "last_sighting_id")
    return rows.groupBy(*POST_KEY).agg(
        F.max_by("created", recency_key).alias("created"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.max_by("last_sighting_id", recency_key).alias("last_sighting_id"),
    )
