"""Streaming ingestion of uploaded workbooks, product rows and captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.text import mentions
from tillstar.operators.conform import conform_schema
from tillstar.operators.keys import filter_new_keys
from tillstar.operators.skew import repartition_if_small
from tillstar.plans.intake.sheets import TRANSACTION_SHEET
from tillstar.plans.mart.dimensions import (
    complete_products,
    one_row_per_sku,
    screen_lengths,
)
from tillstar.plans.social.pages import SEARCH_RESULTS_LAYOUT, PostLayout, extract_posts
from tillstar.schemas import DIM_SKU, TRANSACTIONS
from tillstar.session import cached
from tillstar.sources.store import Transaction, Store, quarantine_table_name
from tillstar.sources.workbooks import decode_sheets, extract_sheet_table
from tillstar.streaming.running import write_to_store


def start_workbook_intake(
    store: Store, workbooks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the typed rows of each new workbook to ``transactions``, keyed by content hash and sheet row.

    Uploads are deduplicated against the content hashes in the ``workbooks`` table, so a re-uploaded file is not
    parsed again, even under a different name. Invalid workbooks and rows go to their respective quarantine tables.
    """

    def stage_new_workbooks(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        uploads_by_hash = batch_df.groupBy(
            F.sha2("content", 256).alias("content_sha256")
        )
        distinct_uploads = uploads_by_hash.agg(
            F.min("workbook_id").alias("workbook_id")
        )
        new_uploads = filter_new_keys(
            distinct_uploads,
            txn.read("workbooks", distinct_uploads.schema),
            ["content_sha256"],
        )
        new_workbooks = repartition_if_small(batch_df, "workbook_id").join(
            txn.append("workbooks", new_uploads), "workbook_id"
        )
        with cached(
            decode_sheets(
                new_workbooks, [TRANSACTION_SHEET], keep=["content_sha256", "file_name"]
            )
        ) as sheets:
            validation = extract_sheet_table(
                sheets, TRANSACTION_SHEET, key="content_sha256"
            )
            txn.append(
                "transactions", conform_schema(validation.accepted, TRANSACTIONS)
            )
            txn.append(quarantine_table_name("workbooks"), validation.rejected)

    return write_to_store(
        workbooks, store, "workbook_intake", stage_new_workbooks, every
    )


def start_sku_dimension(
    store: Store, product_sheet: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert each new SKU into ``dim_sku`` from its earliest valid row. Rows must arrive in upload order."""

    def insert_new_skus(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        validation = screen_lengths(batch_df)
        txn.append(quarantine_table_name("dim_sku"), validation.rejected)
        earliest_products = one_row_per_sku(validation.accepted, newest=False)
        txn.append(
            "dim_sku",
            filter_new_keys(
                earliest_products, txn.read("dim_sku", DIM_SKU), ["sku_id"]
            ),
        )

    return write_to_store(
        complete_products(product_sheet), store, "sku_dimension", insert_new_skus, every
    )


def start_keyword_posts(
    store: Store,
    pages: DataFrame,
    keyword: str,
    layout: PostLayout = SEARCH_RESULTS_LAYOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Append the posts whose caption mentions ``keyword`` to ``keyword_posts``."""

    def append_matching_posts(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        posts = extract_posts(
            batch_df, layout.only("caption"), keep=["page_id", "captured_at"]
        )
        matching_posts = posts.filter(mentions(F.col("caption"), keyword))
        txn.append(
            "keyword_posts",
            matching_posts.select("page_id", "post_index", "captured_at", "caption"),
        )

    return write_to_store(pages, store, "keyword_posts", append_matching_posts, every)
