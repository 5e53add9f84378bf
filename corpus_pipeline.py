"""Corpus pipeline from raw documents to token IDs: language ID, exact and near deduplication, source mixing, tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import stages
from tillstar.session import materialize
from tillstar.sources.tables import read_table

STAGES = [
    ("language_id", stages.keep_identified),
    ("exact_dedup", stages.drop_exact_copies),
    ("jaccard_join", stages.drop_near_copies),
    ("source_mix", stages.mix_to_weights),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table in ``sf_dir``.

    Intermediate results are materialized as Parquet in the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
