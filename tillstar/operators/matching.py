"""Prefix and substring joins, rewritten as equi-joins.

Using "starts with" or "contains" directly as a join condition would compare all pairs of rows within a join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import skew_safe_join

# Each prefix is indexed by its first N characters (its anchor), where N is the largest of these sizes that fits.
ANCHOR_SIZES = [0, *(8**power for power in range(1, 10))]
# Up to this many phrases are inlined in the query plan and checked against every row.
MAX_INLINE_PHRASES = 200
NGRAM_SIZE = 4


def with_matching_prefixes(
    df: DataFrame, text_col: str, prefixes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace ``text_col`` with one row per ``stem`` that has the same ``keys`` and is a proper prefix of the text.

    Candidates are generated only at the lengths of prefixes that share an anchor with the text. The number of
    lengths is bounded by the longest prefix, regardless of how many prefixes there are.
    """
    other_cols = [name for name in df.columns if name != text_col]
    anchor_sizes = F.lit(ANCHOR_SIZES)
    anchor_size = F.array_max(
        F.filter(anchor_sizes, lambda size: size <= F.length("stem"))
    )
    anchors = prefixes.groupBy(
        F.xxhash64(*keys, F.left("stem", anchor_size)).alias("_anchor")
    ).agg(F.collect_set(F.length("stem")).alias("_lengths"))
    probes = df.withColumn("_size", F.explode(anchor_sizes)).filter(
        F.col("_size") < F.length(text_col)
    )
    probes = probes.withColumn("_anchor", F.xxhash64(*keys, F.left(text_col, "_size")))
    prefix_lengths = skew_safe_join(probes, anchors, ["_anchor"]).withColumn(
        "_length", F.explode("_lengths")
    )
    candidates = prefix_lengths.filter(F.col("_length") < F.length(text_col)).select(
        *other_cols, F.left(text_col, "_length").alias("stem")
    )
    return skew_safe_join(
        candidates,
        prefixes.select(*keys, "stem").distinct(),
        [*keys, "stem"],
        "left_semi",
    )


def with_contained_phrases(
    df: DataFrame,
    text_col: str,
    phrases: DataFrame,
    max_inline_phrases: int = MAX_INLINE_PHRASES,
) -> DataFrame:
    """Replace ``text_col`` with one row per distinct non-empty ``phrase`` that is a substring of the text.

    A short phrase list is inlined in the query plan. A longer one is joined on each phrase's leading
    character n-gram, and only those candidates are compared in full.
    """
    other_cols = [name for name in df.columns if name != text_col]
    phrases = phrases.select("phrase").filter(F.col("phrase") != "").distinct()
    collected_phrases = [phrase for (phrase,) in phrases.take(max_inline_phrases + 1)]
    if len(collected_phrases) <= max_inline_phrases:
        candidates = df.withColumn(
            "phrase", F.explode(F.lit(collected_phrases).cast("array<string>"))
        )
    else:
        ngrams = [
            F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{size}}}))"))
            for size in range(1, NGRAM_SIZE + 1)
        ]
        probes = df.withColumn("_gram", F.explode(F.array_distinct(F.concat(*ngrams))))
        candidates = skew_safe_join(
            probes,
            phrases.withColumn("_gram", F.substring("phrase", 1, NGRAM_SIZE)),
            ["_gram"],
        )
    return candidates.filter(F.col(text_col).contains(F.col("phrase"))).select(
        *other_cols, "phrase"
    )
