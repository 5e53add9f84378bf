"""Extract posts from a social site's stored search result pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.labels import absolute_label_date, parse_relative_date
from tillstar.functions.text import mentions
from tillstar.operators.screening import any_of
from tillstar.sources.markup import Selector
from tillstar.sources.pages import (
    count_elements,
    explode_first_texts,
    extract_records,
    read_page_folder,
)
from tillstar.sources.store import Store


class PostLayout(NamedTuple):
    """HTML selectors for a site's post container and the fields inside it."""

    post: Selector
    fields: Mapping[str, Selector]

    def only(self, *names: str) -> PostLayout:
        return PostLayout(self.post, {name: self.fields[name] for name in names})


# The site's generated CSS classes for a post and its three fields. Pass another layout when they change.
SEARCH_RESULTS_LAYOUT = PostLayout(
    Selector("div", "x1yztbdb x1n2onr6 xh8yej3 x1ja2u2z"),
    {
        "caption": Selector("div", "x1l90r2v x1pi30zi x1swvt13 x1iorvi4"),
        "influencer": Selector("div", "xu06os2 x1ok221b"),
        "created": Selector(
            "div",
            "html-div xdj266r x11i5rnm xat24cr x1mh8g0r xexx8yu x4uap5 x18d9i69 xkhd6sd x1q0g3np",
        ),
    },
)
# Labels of the button that expands a truncated post, in English and Thai.
SEE_MORE_MARKERS = ("See more", "ดูเพิ่มเติม")


def extract_posts(
    pages: DataFrame,
    layout: PostLayout = SEARCH_RESULTS_LAYOUT,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return one row per post, with ``post_index`` in page order and a text column per field.

    Nested and duplicate posts are included.
    """
    return extract_records(pages, layout.post, layout.fields, keep).withColumnRenamed(
        "record_index", "post_index"
    )


def load_posts(
    store: Store, pages: DataFrame, layout: PostLayout = SEARCH_RESULTS_LAYOUT
) -> None:
    """Overwrite the ``posts`` table with the posts extracted from ``pages``."""
    with store.change() as txn:
        txn.replace("posts", extract_posts(pages, layout))


def load_saved_pages(
    store: Store, folder: str, layout: PostLayout = SEARCH_RESULTS_LAYOUT
) -> None:
    """Incrementally append posts from ``folder`` to ``saved_posts``, skipping file paths that are already loaded.

    Each post records its ``file_path`` and the load's sequence number (``loaded_by``); runs with no new files do not
    increment it. The paths are recorded in ``saved_pages`` in the same transaction, so a failed run is safe to retry.
    """
    files = read_page_folder(store.spark, folder)
    with store.change() as txn:
        loaded_files = txn.read(
            "saved_pages", StructType.fromDDL("file_path string, loaded_by int")
        )
        new_files = files.select("file_path", "saved_at").join(
            loaded_files, "file_path", "left_anti"
        )
        min_saved_micros = new_files.agg(F.unix_micros(F.min("saved_at"))).first()[0]
        if min_saved_micros is None and "saved_posts" in txn.tables:
            return
        load_id = (loaded_files.agg(F.max("loaded_by")).first()[0] or 0) + 1
        new_files = txn.append(
            "saved_pages",
            new_files.select("file_path", F.lit(load_id).alias("loaded_by")),
        )
        # The timestamp filter only avoids opening files older than every new one. New files are identified by path.
        recent_files = files.filter(
            F.col("saved_at") >= F.timestamp_micros(F.lit(min_saved_micros or 0))
        )
        txn.append(
            "saved_posts",
            extract_posts(recent_files, layout, keep=["file_path"]).join(
                new_files, "file_path"
            ),
        )


def search_page_posts(
    pages: DataFrame,
    keyword: str,
    start: date,
    end: date,
    layout: PostLayout = SEARCH_RESULTS_LAYOUT,
) -> DataFrame:
    """Return the posts in ``pages`` that mention ``keyword`` and were created from ``start`` to ``end``.

    All ``created`` label formats are parsed; relative ones such as ``5h`` resolve against the page's ``captured_at``.
    """
    label = F.col("created")
    posted_on = F.coalesce(
        absolute_label_date(label), parse_relative_date(label, F.col("captured_at"))
    )
    return (
        extract_posts(pages, layout, keep=["page_id", "captured_at"])
        .filter(mentions(F.col("caption"), keyword))
        .select(
            "page_id",
            "post_index",
            posted_on.alias("posted_on"),
            "influencer",
            "caption",
        )
        .filter(F.col("posted_on").between(start, end))
    )


def count_posts(
    pages: DataFrame, layout: PostLayout = SEARCH_RESULTS_LAYOUT
) -> DataFrame:
    """Count the ``posts`` on each page. Zero indicates an empty or failed capture."""
    return count_elements(
        pages, layout.post, keep=["page_id", "url"]
    ).withColumnRenamed("elements", "posts")


def get_distinct_values(
    pages: DataFrame, field: str, layout: PostLayout = SEARCH_RESULTS_LAYOUT
) -> DataFrame:
    """Return the distinct values of ``field`` across all posts, including the empty string."""
    return extract_posts(pages, layout.only(field)).select(field).distinct()


def find_truncated(
    pages: DataFrame, markers: Sequence[str] = SEE_MORE_MARKERS
) -> DataFrame:
    """Find spans whose first direct text node contains a marker, indicating a post not expanded before capture."""
    spans = explode_first_texts(pages, Selector("span"))
    return spans.filter(
        any_of(F.col("first_text").contains(marker) for marker in markers)
    )
