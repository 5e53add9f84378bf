"""Global running totals and ranks that avoid shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.skew import KeyProfile, skew_safe_join
from tillstar.session import materialize

RANGE_COLUMN = "_range"


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split ``df`` into balanced ranges of ``order_by``, at most one per shuffle partition, with IDs in `RANGE_COLUMN`.

    Spark resamples the range boundaries for each job, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each integer amount's running total, including the current row, and its grand total as ``<name>_of_all``.

    Rows are range-partitioned on ``order_by``, which must have no ties. Each partition is summed independently and
    offset by the total of the preceding partitions; there is one offset per shuffle partition.
    """
    partitioned_df = partition_by_range(df, order_by)
    sum_exprs = [F.coalesce(F.sum(amount), F.lit(0)) for amount in amounts.values()]
    sums_by_partition = dict(
        partitioned_df.groupBy(RANGE_COLUMN).agg(F.array(*sum_exprs)).collect()
    )
    ordered_sums = [
        sums_by_partition.get(partition_id, [0] * len(amounts))
        for partition_id in range(max(sums_by_partition, default=0) + 1)
    ]

    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_cols = {}
    for (name, amount), partition_sums in zip(amounts.items(), zip(*ordered_sums)):
        # A single string sends thousands of offsets to the JVM in one call, where it is constant-folded into an array.
        offsets = F.split(
            F.lit(",".join(map(str, accumulate(partition_sums, initial=0)))), ","
        ).cast("array<long>")
        total_cols[name] = offsets[F.col(RANGE_COLUMN)] + F.coalesce(
            F.sum(amount).over(window), F.lit(0)
        )
        total_cols[f"{name}_of_all"] = F.lit(sum(partition_sums)).cast("long")
    return partitioned_df.withColumns(total_cols).drop(RANGE_COLUMN)


def with_lower_counts(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """For each non-null integer measure, add the count of rows with a strictly lower value.

    The total row count is added as ``all_rows``. Only distinct values are ranked, so large groups of ties
    add no cost. ``df`` is scanned twice.
    """
    measures_df = df.withColumns(
        {f"_{name}": value.cast("long") for name, value in measures.items()}
    )
    unpivoted_df = measures_df.select(
        F.posexplode(F.array(*[f"_{name}" for name in measures])).alias(
            "measure", "value"
        )
    )
    ranked_df = with_running_totals(
        unpivoted_df.groupBy("measure", "value").count(),
        ["measure", "value"],
        {"reached": F.col("count")},
    )
    # The running total spans the measures in order, and each measure's counts sum to the total row count.
    total_rows = (F.col("reached_of_all") / len(measures)).cast("long")
    lower_count = F.col("reached") - F.col("count") - F.col("measure") * total_rows

    profile = KeyProfile(measures_df)
    for measure_index, name in enumerate(measures):
        counts_df = ranked_df.filter(F.col("measure") == measure_index).select(
            F.col("value").alias(f"_{name}"),
            lower_count.alias(name),
            total_rows.alias("all_rows"),
        )
        measures_df = skew_safe_join(
            measures_df.drop("all_rows"), counts_df, [f"_{name}"], profile=profile
        )
    return measures_df.select(*df.columns, *measures, "all_rows")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Spark applies the group limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
