"""Skew-safe time series operations per key.

A window over a whole key runs in one task. These operators range-partition rows evenly by key and time. Windows
run within each range, and only one summary row per range is shared with the key's other ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.operators.ranking import RANGE_COLUMN, partition_by_range


def build_validity_intervals(
    rows: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build one row per interval in which a key's non-null ``value_col`` is unchanged (SCD Type 2).

    Expects one row per key and ``time_col``. Returns ``keys``, ``version`` starting at 1, ``value_col``,
    ``valid_from`` and ``valid_to``, which is null for the last interval.
    """
    range_keys = [*keys, RANGE_COLUMN]
    range_window = Window.partitionBy(*range_keys).orderBy(time_col)
    partitioned = partition_by_range(rows, [*keys, time_col]).withColumn(
        "_previous", F.lag(value_col).over(range_window)
    )
    run_starts = partitioned.filter(~F.col(value_col).eqNullSafe(F.col("_previous")))

    # A range's first run does not start a new interval if it continues the previous range's last run.
    range_summaries = run_starts.groupBy(*range_keys).agg(
        F.count("*").alias("runs"),
        F.min(F.struct(time_col, value_col)).alias("first"),
        F.min(F.when(F.col("_previous").isNotNull(), F.col(time_col))).alias(
            "second_time"
        ),
        F.max_by(value_col, time_col).alias("last_value"),
    )
    is_continuation = F.col("first")[value_col].eqNullSafe(
        F.lag("last_value").over(Window.partitionBy(*keys).orderBy(RANGE_COLUMN))
    )
    interval_count = F.col("runs") - F.col("_carries_on").cast("int")
    first_start = F.when(F.col("_carries_on"), F.col("second_time")).otherwise(
        F.col("first")[time_col]
    )
    range_context = range_summaries.withColumn("_carries_on", is_continuation).select(
        *range_keys,
        "_carries_on",
        F.coalesce(
            F.sum(interval_count).over(
                _expanding_window(keys, F.asc(RANGE_COLUMN), -1)
            ),
            F.lit(0),
        ).alias("_spans_before"),
        F.min(first_start)
        .over(_expanding_window(keys, F.desc(RANGE_COLUMN), -1))
        .alias("_next_start"),
    )

    interval_starts = run_starts.join(range_context, range_keys).filter(
        F.col("_previous").isNotNull() | ~F.col("_carries_on")
    )
    return interval_starts.select(
        *keys,
        (F.col("_spans_before") + F.row_number().over(range_window))
        .cast("int")
        .alias("version"),
        value_col,
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(range_window), "_next_start").alias(
            "valid_to"
        ),
    )


def match_nearest_in_time(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Return the nearest candidate's ``value_col`` for each distinct ``keys`` and ``time_col`` in ``probes``.

    Candidates must match on ``keys`` and may be earlier or later. Ties are broken by the smallest ``value_col``.
    The value is null if there is no candidate.
    """
    timeline = (
        probes.select(*keys, time_col, F.lit(True).alias("_probed"))
        .unionByName(
            candidates.select(*keys, time_col, value_col), allowMissingColumns=True
        )
        .groupBy(*keys, time_col)
        .agg(F.bool_or("_probed").alias("_probed"), F.min(value_col).alias(value_col))
    )
    candidate_struct = F.when(
        F.col(value_col).isNotNull(), F.struct(time_col, value_col)
    )
    timeline = partition_by_range(timeline, [*keys, time_col]).withColumn(
        "_offer", candidate_struct
    )

    range_keys = [*keys, RANGE_COLUMN]
    range_summaries = timeline.groupBy(*range_keys).agg(
        F.min("_offer").alias("_first"), F.max("_offer").alias("_last")
    )
    in_other_ranges = {
        "_ranges_before": F.max("_last").over(
            _expanding_window(keys, F.asc(RANGE_COLUMN), -1)
        ),
        "_ranges_after": F.min("_first").over(
            _expanding_window(keys, F.desc(RANGE_COLUMN), -1)
        ),
    }
    in_same_range = {
        "_before": F.max("_offer").over(_expanding_window(range_keys, F.asc(time_col))),
        "_after": F.min("_offer").over(_expanding_window(range_keys, F.desc(time_col))),
    }
    neighbors = (
        timeline.withColumns(in_same_range)
        .filter("_probed")
        .join(range_summaries.withColumns(in_other_ranges), range_keys)
    )

    def with_gap(candidate: Column) -> Column:
        gap = F.abs(candidate[time_col] - F.col(time_col))
        return F.when(
            candidate.isNotNull(),
            F.struct(gap.alias("gap"), candidate[value_col].alias(value_col)),
        )

    nearest = F.least(
        *[with_gap(F.col(name)) for name in in_same_range | in_other_ranges]
    )
    return neighbors.select(*keys, time_col, nearest[value_col].alias(value_col))


def _expanding_window(
    keys: Sequence[str], order_by: Column, end: int = Window.currentRow
) -> WindowSpec:
    """Return an expanding window. Reverse the order to look ahead, as shrinking frames take quadratic time."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )
