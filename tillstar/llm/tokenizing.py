"""SentencePiece encoding and decoding for DataFrames, using shortest paths in a weighted finite-state transducer.

The model file is read once and broadcast; its size scales with the vocabulary. Each text is processed whole in
its input partition, with no shuffle, so duplicate rows are preserved and empty input produces empty output. Nulls
propagate, and an empty string has no token ids. Output columns overwrite existing columns of the same name.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import map_batches, ensure_parallelism
from tillstar.llm.columns import named, text_or_empty, with_struct_fields
from tillstar.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"


def get_default_model_path() -> str:
    """Return the path of `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Special tokens such as ``<s>`` are treated as plain text."""

    def encode_batch(transducer: Transducer, texts: pa.Array) -> pa.Array:
        ids = transducer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths()], ["token_ids", "n_tokens"]
        )

    return _transduce(
        docs,
        model_path,
        text_col,
        text_or_empty(text_col),
        encode_batch,
        "token_ids array<int>, n_tokens int",
    )


def decode(
    df: DataFrame, model_path: str | None = None, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. Null and out-of-vocabulary ids decode as the unknown token."""

    def decode_batch(transducer: Transducer, ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([transducer.decode(ids)], ["decoded"])

    ids = F.coalesce(named(token_ids_col), F.array().cast("array<int>"))
    return _transduce(
        df, model_path, token_ids_col, ids, decode_batch, "decoded string"
    )


def round_trip(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one pass. ``decoded`` differs from the input only where the model normalises it."""

    def round_trip_batch(transducer: Transducer, texts: pa.Array) -> pa.Array:
        ids = transducer.encode(texts)
        columns = [ids, ids.value_lengths(), transducer.decode(ids)]
        return pa.StructArray.from_arrays(columns, ["token_ids", "n_tokens", "decoded"])

    result_schema = "token_ids array<int>, n_tokens int, decoded string"
    return _transduce(
        docs,
        model_path,
        text_col,
        text_or_empty(text_col),
        round_trip_batch,
        result_schema,
    )


def _transduce(
    df: DataFrame,
    model_path: str | None,
    input_col: str,
    filled_input: Column,
    batch_fn: Callable[[Transducer, pa.Array], pa.Array],
    result_schema: str,
) -> DataFrame:
    """Apply the model to ``filled_input`` (``input_col`` with nulls filled), then restore the nulls in the output."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path or get_default_model_path()).read_bytes()
    )
    result = map_batches(
        filled_input,
        lambda: partial(batch_fn, Transducer(model_broadcast.value)),
        result_schema,
    )
    return with_struct_fields(
        ensure_parallelism(df), F.when(named(input_col).isNotNull(), result)
    )
