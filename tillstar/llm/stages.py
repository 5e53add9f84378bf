"""Stages of the standard corpus pipeline. Each takes a Spark session, the documents and the data directory.

Every stage but the last returns input rows with all their columns unchanged. See each operator's module for how
it handles nulls, empty text, ties and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import exact_dedup, jaccard, language, mixing, tokenizing


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not clearly match a language labelled in the corpus. With no labels, all are dropped."""
    return language.drop_unidentified(docs, language.fit_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, so each appears zero, one or two times."""
    return build_standard_mix(docs).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens``, decoded text hash, and whether the round trip is lossless."""
    return tokenizing.round_trip(docs).select(
        "doc_id",
        "token_ids",
        "n_tokens",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def build_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with round-robin source weights 3, 1, 2, a budget of 150% of all words and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.weight_round_robin([3, 1, 2]), share=1.5, max_epochs=2
    )
