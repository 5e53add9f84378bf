from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import jaccard, queries, sieve, tiles
from tillstar.llm.jaccard import drop_near_duplicates, jaccard_join
from tillstar.llm.minhash import SimilarityConfig
from tillstar.sources.tables import read_table


def brute_force_clusters(
    texts: list[str], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in tokenized
    ]
    clusters = [{doc_id} for doc_id in range(len(texts))]
    degrees = [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    return [
        (doc_id, min(members), len(members), degrees[doc_id])
        for doc_id, members in enumerate(clusters)
    ]


def make_adversarial_texts() -> list[str]:
    """Generate texts that stress near-duplicate clustering.

    Includes a large group of variants on both sides of the similarity threshold, a transitive chain,
    exact duplicates and texts that share a passage.
    """
    base = generate_text(1, 150)
    chain = [generate_text(2, 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    variants = [replace_random_words(base, seed, seed % 5) for seed in range(90)]
    return [
        *variants,
        *chain,
        *[
            generate_text(3, 100) + " " + generate_text(seed, 20)
            for seed in range(10, 40)
        ],
        base.upper(),
    ]


def test_query_matches_brute_force(spark, tiny_dir):
    texts = [
        row.text
        for row in read_table(spark, tiny_dir, "documents").orderBy("doc_id").collect()
    ]
    assert_same_rows(
        queries.similar_documents(spark, tiny_dir), brute_force_clusters(texts)
    )


def test_tiling_preserves_all_edges(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 16)
    texts = make_adversarial_texts()
    assert_same_rows(jaccard_join(documents(spark, texts)), brute_force_clusters(texts))


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 16)
    monkeypatch.setattr(tiles, "CROWD", 10)


def test_large_groups_preserve_core_and_non_core_edges(spark, as_if_huge, small_crowds):
    texts = make_adversarial_texts() + make_adversarial_texts()[:20]
    assert_same_rows(jaccard_join(documents(spark, texts)), brute_force_clusters(texts))


def test_dedup_keeps_one_row_per_cluster_in_large_groups(spark, small_crowds):
    texts = make_adversarial_texts()
    representatives = {
        (cluster_id,) for _, cluster_id, _, _ in brute_force_clusters(texts)
    }
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == sorted(representatives)


def test_dense_cluster_is_counted_without_tiling(spark, monkeypatch):
    tiled_row_counts = []
    original_in_tiles = tiles._in_tiles
    monkeypatch.setattr(
        tiles,
        "_in_tiles",
        lambda members_df: tiled_row_counts.append(members_df.count())
        or original_in_tiles(members_df),
    )
    page = generate_text(7, 150)
    texts = [f"{page} visitor {doc_id}" for doc_id in range(5000)]
    assert_same_rows(
        jaccard_join(documents(spark, texts)),
        [(doc_id, 0, 5000, 4999) for doc_id in range(5000)],
    )
    assert tiled_row_counts == [0, 0]


def test_supports_custom_shingle_size_and_threshold(spark):
    texts = make_adversarial_texts()[60:]
    assert_same_rows(
        jaccard_join(documents(spark, texts), SimilarityConfig(0.6, 3)),
        brute_force_clusters(texts, 0.6, 3),
    )


def test_similarity_threshold_is_inclusive():
    words = generate_text(4, 104).split()
    adjacency = SimilarityConfig().links(
        pa.array([" ".join(words[:count]) for count in (104, 84, 83)])
    )
    assert adjacency[0, 1] and not adjacency[0, 2]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, texts = SimilarityConfig(), []
    for seed in range(500):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words[:count]) for count in (104, 84, 44)]
    signatures = config.sign(pa.array(texts))
    sketches = np.array(
        [list(sketch) for sketch in signatures.field("sketch").to_pylist()], np.uint8
    )
    base_indices = np.arange(0, len(texts), 3)
    buckets = signatures.field("buckets").to_pylist()
    assert (
        sketches[base_indices] == sketches[base_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert all(set(buckets[index]) & set(buckets[index + 1]) for index in base_indices)
    assert len(config.survivors(sketches, base_indices, base_indices + 1)[0]) == 500
    assert len(config.survivors(sketches, base_indices, base_indices + 2)[0]) == 0


def edge_case_documents(spark):
    long_text = generate_text(5, 100_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "two words"),
            (5, "TWO\twords"),
            (6, "two words more"),
        ],
        *[
            (7, long_text),
            (8, replace_random_words(long_text, 1, 50)),
            (9, "repeated row"),
            (9, "repeated row"),
            (None, "two words"),
        ],
        (10, " ".join(long_text.split()[:50_000]) + " " + generate_text(6, 50_000)),
    ]
    return with_conflicting_columns(
        documents(
            spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
        )
    )


def test_clusters_edge_case_rows(spark):
    clusters = [(1, 2, 3), (4, 5, None), (6,), (7, 8), (9, 9), (10,)]
    expected = [
        (doc_id, members[0], len(members), len(members) - 1)
        for members in clusters
        for doc_id in members
    ]
    assert_same_rows(jaccard_join(edge_case_documents(spark)), expected)


def test_dedup_keeps_one_row_per_cluster_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    pairs_df = with_conflicting_columns(
        documents(
            spark, [f"pair {n // 2}" for n in range(1000)], doc_id=range(100, 1100)
        )
    )
    docs = edge_case_documents(spark).union(pairs_df)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (1, 4, 6, 7, 9, 10, *range(100, 1100, 2))
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_has_no_edges(spark, texts):
    assert collect_sorted_rows(jaccard_join(documents(spark, texts))) == [
        (0, 0, 1, 0)
    ] * len(texts)
