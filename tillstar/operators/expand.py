"""An Arrow-based flat map for the two input formats that Spark cannot read natively: workbooks and HTML."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.operators.skew import repartition_if_small

# Flush an output batch when either limit is reached, so a huge document cannot exhaust worker memory.
BATCH_ROWS = 10_000
BATCH_CHARACTERS = 16_000_000


def expand_rows(
    rows: DataFrame,
    input_col: str,
    expand_fn: Callable[..., Iterable[tuple]],
    schema: StructType,
    **kwargs: Any,
) -> DataFrame:
    """Replace ``input_col`` with the ``schema`` rows that ``expand_fn(value, **kwargs)`` yields for each value.

    The other columns identify the document and are copied to each output row. The module defining ``expand_fn``
    is pickled by value, so executors do not need this library installed; that module may import only the
    standard library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[expand_fn.__module__])
    id_cols = [name for name in rows.columns if name != input_col]
    arrow_schema = to_arrow_schema(schema)

    def build_batch(
        input_batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        batch = input_batch.select(id_cols).take(row_indices)
        for field, values in zip(arrow_schema, zip(*results)):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, char_count = [], [], 0
            for row_index, value in enumerate(batch.column(input_col)):
                for result in expand_fn(value.as_py(), **kwargs):
                    row_indices.append(row_index)
                    results.append(result)
                    char_count += sum(
                        len(field_value)
                        for field_value in result
                        if isinstance(field_value, str)
                    )
                    if len(results) >= BATCH_ROWS or char_count >= BATCH_CHARACTERS:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, char_count = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    output_schema = StructType([*rows.select(*id_cols).schema, *schema])
    return repartition_if_small(rows, *id_cols).mapInArrow(
        expand_batches, output_schema
    )
