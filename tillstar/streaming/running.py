"""Helpers for streaming from drop folders and writing to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.functions.dates import build_period_filters
from tillstar.session import create_scratch_folder
from tillstar.sources.store import Transaction, Store


def read_drop_folder(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files from ``folder`` as a stream. Use ``maxBytesPerTrigger`` to rate-limit a large backlog."""
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def write_to_store(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``stream_df`` to ``store`` in one atomic transaction.

    Checkpoints are saved in the store, so restarting with the same ``job_name`` resumes the job. Spark retries
    a batch that was in flight when the job stopped; if it was already committed, it is skipped. The query runs
    every ``trigger_interval``, such as "1 minute", or by default processes the available input and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Store(batch_df.sparkSession, store.root.path).change() as txn:
            if txn.claim_load(job_name, batch_id):
                apply_batch(txn, batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint = store.root / "_progress" / job_name
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint.path)
    )


class StreamHistory(NamedTuple):
    """Historical rows of a stream, with its declared schema and the name of its arrival time column."""

    rows: DataFrame
    schema: StructType
    arrived: str


def replay(
    start_query: Callable[..., StreamingQuery],
    *histories: StreamHistory,
    deliveries: int = 3,
) -> None:
    """Replay historical rows through a streaming job in arrival order, e.g. for a backfill.

    ``start_query`` takes one stream per history. The job stops after each delivery and resumes from its
    checkpoint for the next.
    """
    spark = histories[0].rows.sparkSession
    quantiles = [step / deliveries for step in range(1, deliveries)]
    cutoffs = (
        histories[0]
        .rows.agg(F.percentile_approx(F.to_date(histories[0].arrived), quantiles, 100))
        .first()[0]
        or []
    )
    folders = [create_scratch_folder(spark, "arrivals") for _ in histories]
    for delivery in range(len(cutoffs) + 1):
        for folder, (df, _, arrival_col) in zip(folders, histories):
            df.filter(
                build_period_filters(arrival_col, cutoffs)[delivery]
            ).write.parquet(folder, mode="append")
        streams = [
            read_drop_folder(spark, folder, history.schema)
            for folder, history in zip(folders, histories)
        ]
        start_query(*streams).awaitTermination()
