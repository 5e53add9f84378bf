import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tillstar.llm import queries, search, sql
from tillstar.llm.search import quantise_embedding, top_k_search
from tillstar.session import create_small_dataframe


def make_vectors(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, vector map<string, long>")


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_dir), sql.NEAREST_VECTORS, small_dir
    )


@pytest.mark.parametrize("lowest", [1, -9])
def test_sharded_sparse_search_matches_brute_force(spark, monkeypatch, lowest):
    monkeypatch.setattr(search, "OPENING_ROWS", 20)
    rng = random.Random(lowest)

    def generate_vector() -> dict:
        return {
            f"t{int(rng.paretovariate(0.6))}": rng.randint(lowest, 9)
            for _ in range(rng.randrange(12))
        }

    corpus_rows = [
        (vec_id, {"t1": 3, "t2": 3} if vec_id % 3 == 0 else generate_vector())
        for vec_id in range(600)
    ]
    query_rows = [(vec_id, generate_vector()) for vec_id in range(40)]
    expected = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(w * vector.get(term, 0) for term, w in query.items()), vec_id)
            for vec_id, vector in corpus_rows
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:4], 1)
        ]
    result_df = top_k_search(
        make_vectors(spark, query_rows),
        make_vectors(spark, corpus_rows),
        4,
        shard_rows=150,
        block_queries=15,
    )
    assert_same_rows(result_df, expected)


def test_non_essential_terms_are_probed_only_for_competitive_rows(monkeypatch):
    table = pa.table(
        {
            "id": range(100),
            "terms": [[0, 1]] * 2 + [[0]] * 98,
            "weights": [[1, 50], [1, 5]] + [[1]] * 98,
        }
    )
    index = search._InvertedIndex(table, pa.array([0, 1]))
    probe_calls = []
    original_probe = index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda term, rows: probe_calls.append((term, list(rows)))
        or original_probe(term, rows),
    )
    ids, scores = index.above(10, np.array([0, 1]), np.array([1, 1]))
    assert (list(ids), list(scores), probe_calls) == ([0], [51], [(0, [0])])


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, [0.5, -0.001]), (2, [1.0]), (2, [1.0]), (3, []), (None, [9.0, 9.0])],
        *[(4, None), (5, [None, 1.0]), (6, [math.nan, 1.0]), (7, [-math.inf, 1.0])],
    ]
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )
    vectors_df = embeddings_df.withColumn(
        "vector", quantise_embedding(F.col("embedding"), 256)
    )
    expected = [
        (1, 1, 2, 32_768),
        (1, 2, 3, 0),
        (2, 1, 1, 32_768),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert (
        collect_sorted_rows(top_k_search(vectors_df, vectors_df, 5, skip_own_id=True))
        == expected
    )
    assert vectors_df.first().vector == {0: 128, 1: -1}


def test_empty_queries_or_corpus_returns_empty_result(spark):
    non_empty_df = make_vectors(spark, [(1, {"a": 1})])
    empty_df = make_vectors(spark, [])
    assert (
        top_k_search(non_empty_df, empty_df, 1).count()
        == top_k_search(empty_df, non_empty_df, 1).count()
        == 0
    )


def test_score_overflow_raises():
    index = search._InvertedIndex(
        pa.table({"id": [0], "terms": [[0]], "weights": [[2**40]]}), pa.array([0])
    )
    with pytest.raises(OverflowError):
        index.above(0, np.array([0]), np.array([2**40]))
