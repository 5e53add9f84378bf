"""Skew-safe joins and group aggregates for tables where a few keys hold most of the rows.

Aggregations need no skew handling, because Spark partially aggregates each key before the shuffle. Joins and
windows send all rows of a key to one task, and adaptive query execution handles skew only for some joins and
never for windows. These operators detect hot keys first and split their rows by salting. Hot key detection
affects only how rows are partitioned, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillstar.session import cached, materialize

# Fraction of rows sampled to estimate key frequencies.
PROFILE_SHARE = 0.01
# A single task can handle this many rows, regardless of skew.
MIN_HOT_ROWS = 5_000
# Skip profiling for tables below this size.
MIN_PROFILED_BYTES = 256 * 1024
# Inputs below this size per core are often read by fewer tasks than there are cores.
SPREAD_BYTES_PER_CORE = 32 * 1024 * 1024
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 256 * 1024
# One task can sort and group this many numbers or short strings in about 100 MB of memory.
VALUES_PER_TASK = 2_400_000
# Per-row memory overhead, expressed as a number of values.
ROW_OVERHEAD = 4
# Maximum number of non-key columns hashed into a salt. Using more would prevent Spark from pruning them.
SALTED_COLUMNS = 3


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for ``rows``, based on file sizes, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def repartition_if_small(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if estimate_size_bytes(rows) > cores * SPREAD_BYTES_PER_CORE
        else rows.repartition(cores, *partition_cols)
    )


def choose_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced if ``rows`` is too small to need that many."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, estimate_size_bytes(rows) // MIN_TASK_BYTES + 2)


def estimate_sort_partitions(rows: DataFrame, row_count: float) -> int | None:
    """Estimate the partitions needed to sort ``row_count`` rows as wide as ``rows`` without spilling.

    Returns a multiple of the core count, or None if one partition is enough. Spark itself never exceeds the
    session's shuffle partition count, and coalesces partitions by their compressed size.
    """
    required_partitions = (
        row_count * (len(rows.columns) + ROW_OVERHEAD) / VALUES_PER_TASK
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        cores * math.ceil(required_partitions / cores)
        if required_partitions > 1
        else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions, or let Spark choose the count if None."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


class KeyProfile:
    """Hot key statistics for a table, computed once and reused for DataFrames derived from it.

    ``even`` lists key columns already known not to be skewed. All ``expected`` keys are
    profiled in the same scan as the first key requested.
    """

    def __init__(
        self,
        rows: DataFrame,
        even: Sequence[str] = (),
        expected: Sequence[Sequence[str]] = (),
    ):
        self._rows, self._expected = rows, expected
        self._salts: dict[frozenset[str], Column | None] = (
            {frozenset(even): None} if even else {}
        )
        self._row_count = 0.0

    def salts(self, keys: Sequence[str]) -> Column | None:
        """Return the number of salt buckets for each row's key, or None if no key is hot."""
        key_set = frozenset(keys)
        if any(
            profiled_keys <= key_set and salt_count is None
            for profiled_keys, salt_count in self._salts.items()
        ):
            return None
        if key_set not in self._salts:
            unprofiled = {
                frozenset(cols): cols
                for cols in (keys, *self._expected)
                if frozenset(cols) not in self._salts
            }
            self._salts |= zip(
                unprofiled,
                self._measure([F.xxhash64(*cols) for cols in unprofiled.values()]),
            )
        return self._salts[key_set]

    def tasks(self, keys: Sequence[str]) -> int | None:
        """Return `estimate_sort_partitions` for a shuffle by ``keys``, using the row count from the hot key scan."""
        self.salts(keys)
        return estimate_sort_partitions(self._rows, self._row_count)

    def _measure(self, hashes: Sequence[Column]) -> list[Column | None]:
        """Estimate salt bucket counts for each key hash expression from a sample.

        A key is hot if it alone would fill half a shuffle partition, which bounds the number of hot keys.
        """
        if estimate_size_bytes(self._rows) < MIN_PROFILED_BYTES:
            return [None] * len(hashes)
        max_hot_keys = 2 * int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample = self._rows.select(F.array(*hashes).alias("hashes")).sample(
            PROFILE_SHARE, seed=1
        )
        exploded = sample.select(F.posexplode("hashes").alias("place", "key_hash"))
        counts = exploded.groupingSets(
            [["place", "key_hash"], ["place"]], "place", "key_hash"
        ).count()
        top_counts = (
            counts.orderBy(F.desc("count"))
            .limit((max_hot_keys + 1) * len(hashes))
            .collect()
        )
        sample_size = top_counts[0]["count"] if top_counts else 0
        self._row_count = sample_size / PROFILE_SHARE
        hot_threshold = max(sample_size / max_hot_keys, MIN_HOT_ROWS * PROFILE_SHARE)

        def build_salt_count(key_index: int, key_hash: Column) -> Column | None:
            hashes_by_salt_count = defaultdict(list)
            for row_key_index, value, count in top_counts:
                if (
                    row_key_index == key_index
                    and value is not None
                    and count > hot_threshold
                ):
                    hashes_by_salt_count[
                        4 ** math.ceil(math.log(count / hot_threshold, 4))
                    ].append(value)
            cases = [
                F.when(key_hash.isin(values), salt_count)
                for salt_count, values in hashes_by_salt_count.items()
            ]
            return F.coalesce(*cases, F.lit(1)) if cases else None

        return [
            build_salt_count(key_index, key_hash)
            for key_index, key_hash in enumerate(hashes)
        ]


def _add_salt(rows: DataFrame, keys: Sequence[str], salt_count: Column) -> DataFrame:
    """Add a salt hashed from the partition ID and non-key columns. Unlike a random salt, it is stable on retry."""
    non_key_cols = [
        field.name
        for field in rows.schema
        if field.name not in keys and isinstance(field.dataType, AtomicType)
    ]
    return rows.withColumn(
        "_salt",
        F.pmod(
            F.hash(F.spark_partition_id(), *non_key_cols[:SALTED_COLUMNS]), salt_count
        ),
    )


def _replicate_for_salts(lookup: DataFrame, salt_count: Column) -> DataFrame:
    return lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: KeyProfile | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``rows``, whose join keys may be skewed, to a ``lookup`` that has few rows per key.

    ``lookup`` is broadcast if it is small enough. Otherwise both sides are shuffled, into ``tasks`` partitions if
    given, and lookup rows for hot keys are replicated per salt. ``how`` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    keys = list(keys)
    if mismatched := [
        key for key in keys if rows.schema[key].dataType != lookup.schema[key].dataType
    ]:
        raise ValueError(
            f"keys need the same type on both sides to get the same salts: {', '.join(mismatched)}"
        )
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    salt_count = (profile or KeyProfile(rows)).salts(keys)
    if salt_count is not None:
        rows, lookup, keys = (
            _add_salt(rows, keys, salt_count),
            _replicate_for_salts(lookup, salt_count),
            [*keys, "_salt"],
        )
    if tasks:
        rows, lookup = repartition_by_keys(rows, keys, tasks), repartition_by_keys(
            lookup, keys, tasks
        )
    joined = rows.join(lookup, keys, how)
    return joined if salt_count is None else joined.drop("_salt")


def deduplicate_and_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], profile: KeyProfile
) -> DataFrame:
    """Deduplicate ``rows`` and inner-join them as in `skew_safe_join`, using one shuffle for both steps."""
    join_keys = list(keys)
    salt_count = profile.salts(keys)
    if salt_count is not None:
        rows = rows.filter(salt_count == 1).union(
            rows.filter(salt_count > 1).distinct()
        )
        rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), salt_count))
        lookup = _replicate_for_salts(lookup, salt_count)
        join_keys = [*keys, "_salt"]
    return (
        repartition_by_keys(rows, join_keys, profile.tasks(keys))
        .distinct()
        .join(lookup, join_keys)
        .drop("_salt")
    )


@contextmanager
def joined_repeatedly(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to any lookup as in `skew_safe_join`, shuffling ``rows`` only once."""
    profile = KeyProfile(rows)
    salt_count = profile.salts(keys)
    tasks = profile.tasks(keys) or choose_partition_count(rows)
    join_keys = list(keys) if salt_count is None else [*keys, "_salt"]
    salted = rows if salt_count is None else _add_salt(rows, keys, salt_count)
    with cached(
        repartition_by_keys(salted, join_keys, tasks).sortWithinPartitions(*join_keys)
    ) as cached_rows:
        # Materialize the cache, as Spark only knows its partitioning once it is populated.
        cached_rows.count()
        yield lambda lookup: cached_rows.join(
            lookup if salt_count is None else _replicate_for_salts(lookup, salt_count),
            join_keys,
        ).drop("_salt")


def apply_in_one_shuffle(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, KeyProfile], DataFrame],
    profile: KeyProfile,
) -> DataFrame:
    """Apply ``transform``, which computes group aggregates over prefixes of ``keys``, with one shared shuffle and sort.

    Rows whose first key is hot cannot be colocated. They are materialized and passed to ``transform``
    separately, so that only they incur a scan and a shuffle per aggregate.
    """
    salt_count = profile.salts(keys[:1])
    unskewed = rows if salt_count is None else rows.filter(salt_count == 1)
    clustered = repartition_by_keys(
        unskewed, keys[:1], profile.tasks(keys[:1])
    ).sortWithinPartitions(*keys)
    result = transform(clustered, KeyProfile(unskewed, even=keys[:1]))
    return (
        result
        if salt_count is None
        else result.unionByName(
            transform(materialize(rows.filter(salt_count > 1)), profile)
        )
    )


def count_rows_by_key(
    rows: DataFrame, keys: Sequence[str], profile: KeyProfile
) -> DataFrame:
    """Return the distinct ``rows`` with their ``count``, using one shuffle that later steps on ``keys`` can reuse.

    Rows with a hot key are pre-aggregated, so that their task receives only the counts.
    """
    salt_count = profile.salts(keys)
    counts = rows.withColumn("count", F.lit(1))
    if salt_count is not None:
        counts = counts.filter(salt_count == 1).union(
            rows.filter(salt_count > 1).groupBy(*rows.columns).count()
        )
    return (
        repartition_by_keys(counts, keys, profile.tasks(keys))
        .groupBy(*rows.columns)
        .agg(F.sum("count").alias("count"))
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    profile: KeyProfile | None = None,
    then: Callable[[Column], Column] = lambda agg: agg,
) -> DataFrame:
    """Add aggregates of each row's group as new columns. Null keys are grouped like any other value.

    Unskewed groups use a window. Hot groups are aggregated in parallel and broadcast back; the broadcast is
    bounded, with one row per hot key. ``then`` can shrink an aggregate before it is copied to each row.
    """
    salt_count = (profile or KeyProfile(rows)).salts(keys)
    if salt_count is None:
        group_window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: then(agg.over(group_window)) for name, agg in aggregates.items()}
        )

    hot_aggregates = (
        rows.filter(salt_count > 1)
        .groupBy(F.struct(*keys).alias("_hot_key"))
        .agg(
            F.struct(
                *[then(agg).alias(name) for name, agg in aggregates.items()]
            ).alias("_hot")
        )
    )
    salted_window = Window.partitionBy(*keys, "_salt")
    return (
        _add_salt(rows, keys, salt_count)
        .withColumns(
            {name: then(agg.over(salted_window)) for name, agg in aggregates.items()}
        )
        .join(F.broadcast(hot_aggregates), F.struct(*keys) == F.col("_hot_key"), "left")
        .withColumns(
            {
                name: F.when(F.col("_hot").isNull(), F.col(name)).otherwise(
                    F.col("_hot")[name]
                )
                for name in aggregates
            }
        )
        .drop("_salt", "_hot_key", "_hot")
    )
