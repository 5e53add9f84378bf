"""Hold order lines with an unknown SKU until its product row arrives or they expire.

A stream-stream join would put all pending lines for a hot SKU in one state partition. It could also never evict
a listing, because a listing releases lines no matter how much later they arrive. Instead, both streams feed one
job that only appends to its tables: ``held_lines``, ``sku_listings`` and ``released_lines``, whose quarantine
table holds the expired lines. Each micro-batch evaluates its own lines and any earlier lines whose deadline
means that its product rows can still affect them.

Rows in both streams may arrive out of order. A late-arriving listing with an earlier timestamp can only release
a line or move its release time earlier. The line is then appended again, and `get_line_outcomes` deduplicates
by taking the earliest release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.operators.keys import filter_new_keys
from tillstar.operators.screening import ValidationResult, passthrough_columns
from tillstar.operators.skew import skew_safe_join
from tillstar.plans.incremental.merging import FOLDERS_PER_PART, append_new_deliveries
from tillstar.plans.mart.dimensions import complete_products
from tillstar.schemas import DIM_SKU, ORDER_LINES
from tillstar.session import cached
from tillstar.sources.store import Transaction, Store, quarantine_table_name
from tillstar.streaming.running import write_to_store

MAX_WAIT_DAYS = 14

_LISTINGS_SCHEMA = (
    StructType().add("sku_id", "string").add("listed_at", "timestamp_ntz")
)
_WATERMARK_SCHEMA = StructType().add("reached", "timestamp_ntz")


def start_lines_await_sku(
    store: Store,
    lines: DataFrame,
    product_sheet: DataFrame,
    max_wait_days: int = MAX_WAIT_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Hold lines whose SKU is missing from ``dim_sku`` until a complete product row lists it.

    The job's watermark is the latest upload time of any product row. A line expires once the watermark passes
    its deadline.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            min_uploaded_at, max_uploaded_at = _to_timestamp_literals(
                batch_df.agg(F.min("uploaded_at"), F.max("uploaded_at"))
            )
            listings = _get_earliest_listings(
                complete_products(batch_df).withColumnRenamed(
                    "uploaded_at", "listed_at"
                )
            )
            incoming_lines = batch_df.dropna(subset=["line_id", "sku_id"]).select(
                *ORDER_LINES.names
            )
            unmatched_lines = filter_new_keys(
                incoming_lines, txn.read("dim_sku", DIM_SKU), ["sku_id"]
            )
            _resolve_pending_lines(
                txn,
                unmatched_lines,
                listings,
                min_uploaded_at,
                max_uploaded_at,
                max_wait_days,
            )

    combined_stream = lines.unionByName(product_sheet, allowMissingColumns=True)
    return write_to_store(
        combined_stream, store, "lines_await_sku", process_batch, every
    )


def expire_pending_lines(store: Store, max_wait_days: int = MAX_WAIT_DAYS) -> None:
    """Expire all pending lines by advancing the watermark past their deadlines. Call after both streams have ended."""
    with store.change() as txn:
        held_lines = txn.read("held_lines", ORDER_LINES)
        (end_time,) = _to_timestamp_literals(
            held_lines.agg(
                F.max("loaded_at")
                + F.make_dt_interval(F.lit(max_wait_days), secs=F.lit(1))
            )
        )
        _resolve_pending_lines(
            txn,
            held_lines.limit(0),
            txn.read("sku_listings", _LISTINGS_SCHEMA).limit(0),
            end_time,
            end_time,
            max_wait_days,
        )


def get_line_outcomes(store: Store) -> DataFrame:
    """Return each resolved line's ``status`` (released or expired) and its earliest release time."""
    snapshot = store.snapshot()
    released_lines = snapshot.read("released_lines").select(
        "line_id", "sku_id", "released_at"
    )
    expired_lines = snapshot.read(quarantine_table_name("released_lines")).select(
        "row.line_id", "row.sku_id"
    )
    released_at = F.min("released_at")
    status = F.when(released_at.isNull(), "expired").otherwise("released")
    outcomes_by_line = released_lines.unionByName(
        expired_lines, allowMissingColumns=True
    ).groupBy("line_id", "sku_id")
    return outcomes_by_line.agg(
        status.alias("status"), released_at.alias("released_at")
    )


def _resolve_pending_lines(
    txn: Transaction,
    lines: DataFrame,
    listings: DataFrame,
    min_uploaded_at: Column,
    max_uploaded_at: Column,
    max_wait_days: int,
) -> None:
    """Store a batch's ``lines`` and ``listings``, then append any new or changed line outcomes.

    ``min_uploaded_at`` and ``max_uploaded_at`` bound the upload times of the batch's product rows.
    """
    max_wait = F.make_dt_interval(F.lit(max_wait_days))
    deadline = F.col("loaded_at") + max_wait
    (old_watermark,) = _to_timestamp_literals(
        txn.read("upload_clock", _WATERMARK_SCHEMA).agg(F.max("reached"))
    )
    new_watermark = F.greatest(old_watermark, max_uploaded_at)

    # A line's outcome cannot change if its deadline precedes both the old watermark and the batch's earliest upload.
    # This filter is pushed down to the scan, which skips the files of those lines.
    may_change = old_watermark.isNull() | (
        F.col("loaded_at") >= F.least(old_watermark, min_uploaded_at) - max_wait
    )
    existing_lines = txn.read("held_lines", ORDER_LINES).filter(
        max_uploaded_at.isNotNull() & may_change
    )
    existing_listings = txn.read("sku_listings", _LISTINGS_SCHEMA).withColumn(
        "known_at", F.col("listed_at")
    )
    new_lines = append_new_deliveries(txn, "held_lines", lines, "line_id", "loaded_at")
    affected_lines = existing_lines.withColumn("judged", F.lit(True)).union(
        new_lines.withColumn("judged", F.lit(False))
    )
    merged_listings = existing_listings.unionByName(
        txn.append("sku_listings", listings), allowMissingColumns=True
    )
    merged_listings = merged_listings.groupBy("sku_id").agg(
        F.min("listed_at").alias("listed_at"), F.min("known_at").alias("known_at")
    )

    def compute_outcome(listed_at_col: str, watermark: Column) -> Column:
        listed_in_time = F.col(listed_at_col) <= deadline
        return F.when(
            listed_in_time | (watermark > deadline),
            F.array(F.when(listed_in_time, F.greatest("loaded_at", listed_at_col))),
        )

    old_outcome = F.when(F.col("judged"), compute_outcome("known_at", old_watermark))
    new_outcome = compute_outcome("listed_at", new_watermark)
    changed_lines = skew_safe_join(
        affected_lines, merged_listings, ["sku_id"], "left"
    ).filter(~new_outcome.eqNullSafe(old_outcome))
    columns = passthrough_columns(ORDER_LINES.names) | {"released_at": new_outcome[0]}
    txn.append(
        "released_lines",
        ValidationResult(
            changed_lines,
            F.when(new_outcome[0].isNull(), "expired"),
            columns,
            ORDER_LINES.names,
        ),
    )
    txn.replace(
        "upload_clock",
        txn.spark.range(1, numPartitions=1).select(new_watermark.alias("reached")),
    )
    txn.compact("sku_listings", _get_earliest_listings, beyond=FOLDERS_PER_PART)


def _get_earliest_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy("sku_id").agg(F.min("listed_at").alias("listed_at"))


def _to_timestamp_literals(single_row_df: DataFrame) -> list[Column]:
    """Return the row's timestamps as literals. They are collected as strings to avoid time zone conversion."""
    timestamp_strings = single_row_df.select(
        F.array("*").cast("array<string>")
    ).first()[0]
    return [F.lit(value).cast("timestamp_ntz") for value in timestamp_strings]
