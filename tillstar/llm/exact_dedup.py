"""Exact deduplication by progressive refinement: match on length, then prefix hash, then SHA-256.

A single scan computes each text's length and prefix hash, and the first two aggregations run on those
fingerprints. Only the remaining candidates are hashed in full. Duplicates are partially aggregated before each
shuffle, so groups can be arbitrarily large.

Texts are compared in full without normalisation, and null equals the empty string. In each duplicate group the
row with the largest id is kept, with null ids ranking lowest. Identical rows are also duplicates, so only one is
kept. Empty input produces an empty result. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import named, pack_columns, text_or_empty, unpack_columns
from tillstar.llm.sieve import BloomFilter
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.skew import skew_safe_join
from tillstar.session import materialize

PREFIX_CHARACTERS = 64


def find_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``key``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept`` for each input row."""
    packed = docs.select(
        pack_columns([key, *carry]),
        named(key).alias("id"),
        text_or_empty(text).alias("text"),
    )
    candidates, unique = _split_duplicate_candidates(packed)
    hashed = materialize(
        candidates.withColumn("serial", F.monotonically_increasing_id())
    )
    groups = hashed.groupBy("digest").agg(
        F.max(F.struct("id", "serial")).alias("stays"), F.count("*").alias("size")
    )
    grouped = unpack_columns(
        skew_safe_join(hashed, materialize(groups), ["digest"]),
        keep_id=F.col("stays.id"),
        group_size=F.col("size"),
        kept=F.col("serial") == F.col("stays.serial"),
    )
    singletons = unpack_columns(
        unique, keep_id=F.col("id"), group_size=F.lit(1).cast("long"), kept=F.lit(True)
    )
    return grouped.unionByName(singletons)


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows `find_exact_duplicates` keeps, with all columns. Only duplicate candidates are shuffled."""
    packed = docs.select(
        pack_columns(docs.columns),
        named(key).alias("id"),
        text_or_empty(text).alias("text"),
    )
    candidates, unique = _split_duplicate_candidates(packed)
    return unpack_columns(unique).union(
        unpack_columns(top_n_per_group(candidates, ["digest"], [F.desc("id")], 1))
    )


def _split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates, with the ``digest`` of their text, and rows known to be unique."""
    length = F.octet_length("text").alias("length")
    prefix_hash = F.xxhash64(F.substring("text", 1, PREFIX_CHARACTERS)).alias("prefix")
    fingerprints = materialize(df.select(length, prefix_hash))
    length_matches, _ = BloomFilter(_find_duplicate_keys(fingerprints, "length")).split(
        fingerprints, "length"
    )
    candidates, unique = BloomFilter(
        _find_duplicate_keys(length_matches, "length", "prefix")
    ).split(df, length, prefix_hash)
    return candidates.withColumn("digest", F.unhex(text_sha256("text"))).drop(
        "text"
    ), unique.drop("text")


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)


def text_sha256(text: str) -> Column:
    """Return the lowercase SHA-256 hex digest of a text column's UTF-8 bytes, treating null as empty."""
    return F.sha2(text_or_empty(text), 256)
