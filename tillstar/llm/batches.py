"""Helpers for running Python UDFs on executors over Arrow batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.skew import estimate_size_bytes

# Spark's minimum file split size. Inputs with fewer bytes than this per core leave cores idle.
SMALLEST_SPLIT_BYTES = 4 << 20
# Lower than Spark's 64 MB default because both the JVM and Python hold several batches off-heap.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to be read in parallel. Return larger inputs unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if estimate_size_bytes(rows) < num_cores * SMALLEST_SPLIT_BYTES
        else rows
    )


def map_batches(
    column: Column,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    size: int = BATCH_BYTES,
) -> Column:
    """Transform a string or array column with a function that ``make_mapper`` builds once per task.

    The function receives about ``size`` bytes or elements per call. Oversized values are never split. This also
    sets the session's Arrow batch size limit to `BATCH_BYTES` unless one is already configured.
    """

    def apply_mapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            yield from map(mapper, iter_batches(batch, size))
            pa.default_memory_pool().release_unused()

    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    register_pickle_by_value()
    return F.arrow_udf(apply_mapper, return_type)(column)


def iter_batches(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or elements, without splitting any string or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def lengths_to_offsets(lengths: pa.Array | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])
