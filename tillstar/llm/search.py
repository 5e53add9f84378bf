"""Exact top-k search by inner product, using MaxScore (Turtle and Flood, 1995) on a sharded inverted index.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each (shard, block) pair
runs in one task, which returns at most k rows per query, and the per-shard results are merged. Nothing is
broadcast, and identical vectors do not cause skew.

A vector is a map from terms to signed integer weights; a missing or null weight is 0. Rows with a null id or
vector are ignored. Rows are deduplicated by id. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import register_pickle_by_value
from tillstar.llm.columns import named
from tillstar.operators.ranking import top_n_per_group

# A shard's first rows are searched separately to give each query a pruning threshold for the rest.
OPENING_ROWS = 512
# Shards are not split below this size just to increase parallelism.
SMALLEST_SHARD = 4096


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Quantise a dense vector to a map of index to ``floor(scale * x)``. Null if any value is null or non-finite."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite,
        F.map_from_entries(
            F.transform(components, lambda x, i: F.struct(i, F.floor(scale * x)))
        ),
    )


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = False,
    shard_rows: int = 32_768,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return up to k top-scoring rows per ``query_id``, with a 1-based ``rank``, the row's ``key`` and ``score``.

    Ties go to the smaller id, which must be an integer. A row that shares no term with the query scores 0.
    ``skip_own_id`` excludes the row with the query's own id. Scores that could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_rows = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_rows / shard_rows), min(n_rows // SMALLEST_SHARD, parallelism), 1
    )
    n_blocks = max(
        math.ceil(queries.count() / block_queries), math.ceil(parallelism / n_shards)
    )

    def partition(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        df = df.select(
            named(key).cast("long").alias("id"), named(vector_col).alias("vector")
        )
        return df.select(
            "id",
            F.map_keys("vector").alias("terms"),
            F.map_values("vector").cast("array<long>").alias("weights"),
            F.pmod(F.hash("id"), F.lit(n_partitions)).alias(partition_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        ).groupBy("shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            _clean_vectors(shard), _clean_vectors(block), k, skip_own_id
        )

    register_pickle_by_value()
    cogrouped = partition(rows, "shard", n_shards, "block", n_blocks).cogroup(
        partition(queries, "block", n_blocks, "shard", n_shards)
    )
    candidates = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k)
    return top_k.select(
        "query_id", F.col("position").alias("rank"), F.col("id").alias(key), "score"
    )


def _clean_vectors(rows: pa.Table) -> pa.Table:
    """Drop rows with a null id or vector, then sort and deduplicate by id, keeping the vector that sorts last."""
    rows = rows.filter(
        pc.and_(rows["id"].is_valid(), rows["terms"].is_valid())
    ).sort_by("id")
    _, indices, counts = np.unique(
        rows["id"].to_numpy(), return_index=True, return_counts=True
    )
    for i in np.flatnonzero(counts > 1):
        duplicates = range(indices[i], indices[i] + counts[i])
        indices[i] = max(
            duplicates,
            key=lambda row: (rows["terms"][row].as_py(), str(rows["weights"][row])),
        )
    return rows.take(indices)


def _extract_sparse_entries(
    rows: pa.Table, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, term indices and weights (COO format) of entries whose term is in ``vocabulary``."""
    terms = (
        pc.index_in(pc.list_flatten(rows["terms"]), vocabulary).fill_null(-1).to_numpy()
    )
    weights = pc.list_flatten(rows["weights"]).fill_null(0).to_numpy()
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy()
    )
    return row_indices[terms >= 0], terms[terms >= 0], weights[terms >= 0]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard) and len(block):
        vocabulary = pc.unique(pc.list_flatten(block["terms"]))
        segments = [
            _InvertedIndex(part, vocabulary)
            for part in (shard[:OPENING_ROWS], shard[OPENING_ROWS:])
            if len(part)
        ]
        query_indices, terms, weights = _extract_sparse_entries(block, vocabulary)
        spans = pairwise(np.searchsorted(query_indices, np.arange(len(block) + 1)))
        for query_id, (start, end) in zip(block["id"].to_pylist(), spans):
            ids = scores = np.empty(0, np.int64)
            for segment in segments:
                # Later rows have larger ids and lose ties, so they must strictly exceed the k-th score.
                threshold = scores[-1] if len(scores) == k else np.iinfo(np.int64).min
                hit_ids, hit_scores = segment.above(
                    threshold, terms[start:end], weights[start:end]
                )
                allowed = (hit_ids != query_id) | (not skip_own_id)
                ids = np.append(ids, hit_ids[allowed])
                scores = np.append(scores, hit_scores[allowed])
                top_k = np.argsort(-scores, kind="stable")[:k]
                ids, scores = ids[top_k], scores[top_k]
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(dict(zip(("query_id", "id", "score"), np.hstack(results))))


class _InvertedIndex:
    """An inverted index over consecutive rows, storing each term's posting list, weights and weight bounds."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        self._ids = rows["id"].to_numpy()
        row_indices, terms, weights = _extract_sparse_entries(rows, vocabulary)
        order = np.argsort(terms, kind="stable")
        offsets = np.searchsorted(terms[order], np.arange(1, len(vocabulary)))
        # A term that occurs in every row needs no posting list.
        self._rows = [
            None if len(postings) == len(rows) else postings
            for postings in np.split(row_indices[order], offsets)
        ]
        self._weights = np.split(weights[order], offsets)
        self._lowest, self._highest = np.zeros((2, len(vocabulary)), np.int64)
        np.minimum.at(self._lowest, terms, weights)
        np.maximum.at(self._highest, terms, weights)
        self._largest = np.maximum(self._highest, -self._lowest.astype(float))

    def above(
        self, threshold: int, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of rows that score above ``threshold``.

        The lowest-impact terms, whose upper bounds sum to at most the threshold, are non-essential: no row
        qualifies on those terms alone.
        """
        if self._largest[terms] @ np.abs(weights.astype(float)) >= 2.0**63:
            raise OverflowError("scores may not fit in 64 bits")
        bounds = np.maximum(
            weights * self._highest[terms], weights * self._lowest[terms]
        )
        order = np.argsort(bounds)
        query = list(zip(terms[order].tolist(), weights[order].tolist()))
        cumulative_bounds = np.cumsum(bounds[order])
        n_non_essential = int(np.searchsorted(cumulative_bounds, threshold, "right"))

        scores = np.zeros(len(self._ids), np.int64)
        for term, weight in query[n_non_essential:]:
            if self._rows[term] is None:
                scores += weight * self._weights[term]
            else:
                scores[self._rows[term]] += weight * self._weights[term]

        rows = np.arange(len(scores))
        for i in reversed(range(n_non_essential)):
            competitive = (scores > threshold - cumulative_bounds[i]).nonzero()[0]
            rows = rows[competitive]
            scores = scores[competitive]
            if not len(rows):
                break
            term, weight = query[i]
            scores += weight * self._probe(term, rows)
        above_threshold = scores > threshold
        return self._ids[rows[above_threshold]], scores[above_threshold]

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray | int:
        postings = self._rows[term]
        weights = self._weights[term]
        if postings is None:
            return weights[rows]
        if not len(postings):
            return 0
        positions = np.minimum(np.searchsorted(postings, rows), len(postings) - 1)
        return np.where(postings[positions] == rows, weights[positions], 0)
