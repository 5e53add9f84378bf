"""Similarity self-join on the Jaccard index of word shingles, with Bayesian candidate pruning.

1. A single scan computes each text's MinHash signature. Identical texts collapse into one *node* with a count.
2. Nodes that share an LSH band bucket are candidates. Their signatures are compared incrementally, and a pair is
   pruned once its posterior probability of reaching the threshold is negligible.
3. The remaining pairs connect nodes into *candidate components*. Only these nodes' texts are fetched, once each,
   and compared exactly.
4. The verified links connect nodes into clusters.

Pairs exist only inside tasks, which return counts and spanning edges. Buckets and candidate components are split
into `tiles` of bounded size, so no group is truncated or has to fit in one task. Exact duplicates take linear
work, as does the core of a large near-duplicate group, whose members are compared only with nodes outside it:

* When finding components and clusters, the core is the nodes already known to be connected to the centre.
* When counting links, it is the texts within half the maximum distance of the centre. Jaccard distance is a
  metric, so these are all linked to each other, and their links are counted without comparing them.

Words are split on whitespace and lowercased. A text with fewer words than the shingle size yields one shingle of
all its words, so null and blank texts match each other and nothing else. Every input row is a document, even if
its id is null or duplicated. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    map_batches,
    lengths_to_offsets,
    ensure_parallelism,
    iter_batches,
)
from tillstar.llm.columns import named, pack_columns, text_or_empty, unpack_columns
from tillstar.llm.minhash import SimilarityConfig, merge_labels
from tillstar.llm.sieve import BloomFilter
from tillstar.llm.tiles import build_tiles_and_cores, should_compare
from tillstar.operators.graphs import connected_components
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.skew import skew_safe_join, with_group_totals
from tillstar.session import materialize

# Target number of nodes per block, reduced if their texts would exceed BLOCK_BYTES.
BLOCK_NODES = 512
BLOCK_BYTES = 4 << 20
# Candidate components are split further to keep all tasks busy, down to this many nodes per block.
SMALLEST_BLOCK = 64


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``class_id``, ``class_size`` and ``n_links`` for each document.

    ``n_links`` is the number of other documents similar to it, including exact duplicates. A cluster is a
    connected component of those links, and ``class_id`` is the smallest id in the cluster.
    """
    signatures, clusters = _cluster_documents(
        docs, similarity, similarity.clique_of_first, key, text
    )
    joined = skew_safe_join(
        signatures.select("id", "digest"), clusters, ["digest"], "left"
    )
    return joined.select(
        F.col("id").alias(key),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all columns. Rows without links are not shuffled."""
    _, clusters = _cluster_documents(
        docs, similarity, similarity.class_of_first, key, text
    )
    packed = docs.select(
        pack_columns(docs.columns), named(key).alias("id"), _digest(text)
    )
    candidates, unique = BloomFilter(clusters.select("digest")).split(packed, "digest")
    first_per_digest = top_n_per_group(
        candidates, ["digest"], [F.asc_nulls_last("id")], 1
    )
    return unpack_columns(unique).union(
        unpack_columns(
            first_per_digest.join(clusters.filter("NOT leads"), "digest", "left_anti")
        )
    )


def _digest(text: str) -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(text), 256)), 1, 16).alias("digest")


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    select_core: Callable[[pa.Array], np.ndarray],
    key: str,
    text: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id``, ``digest`` and signature, and the cluster and link count of each non-singleton digest.

    All texts chosen by ``select_core`` are treated as linked to each other.
    """
    valid_text = F.make_valid_utf8(text_or_empty(text))
    signature = map_batches(
        valid_text,
        lambda: similarity.sign,
        "sketch binary, buckets array<long>",
        1 << 20,
    )
    size = F.octet_length(text_or_empty(text)).alias("bytes")
    signatures = ensure_parallelism(docs).select(
        named(key).alias("id"), _digest(text), size, signature.alias("signature")
    )
    signatures = materialize(signatures.select("id", "digest", "bytes", "signature.*"))
    nodes = signatures.groupBy("digest", "bytes", "sketch", "buckets")
    nodes = nodes.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    def with_texts(df: DataFrame) -> DataFrame:
        texts, _ = BloomFilter(df.select("digest")).split(
            docs.select(_digest(text), valid_text.alias("value")), "digest"
        )
        return df.join(texts.distinct(), "digest")

    edges, centrality = _build_candidate_edges(nodes, similarity)
    members = materialize(
        nodes.drop("sketch", "buckets").join(_label_components(edges), "node")
    )
    tiles, cores = build_tiles_and_cores(
        members,
        _text_block_count(docs.sparkSession),
        with_texts,
        select_core,
        centrality,
    )
    verified_links = materialize(
        _count_tile_links(tiles, similarity).union(_count_core_links(cores, members))
    )
    return signatures, _build_clusters(nodes, verified_links)


def _label_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in ``edges`` with the smallest node of its connected component as ``group``."""
    non_roots = connected_components(edges).toDF("node", "group")
    return non_roots.union(non_roots.select("group", "group").distinct())


def _build_candidate_edges(
    nodes: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return spanning edges for the candidate pairs that pass pruning, and the ``centrality`` of each core's centre."""

    def with_sketches(df: DataFrame) -> DataFrame:
        return df.join(nodes.select("node", F.col("sketch").alias("value")), "node")

    def matches_first_sketch(sketches: pa.Array) -> np.ndarray:
        indices = np.arange(len(sketches))
        return np.isin(
            indices,
            similarity.survivors(
                _sketches_to_matrix(sketches), np.zeros_like(indices), indices
            )[1],
        )

    entries = nodes.select("node", F.explode("buckets").alias("group"))
    tiles, cores = build_tiles_and_cores(
        entries, F.ceil(F.count("*") / BLOCK_NODES), with_sketches, matches_first_sketch
    )
    # Edges point to a tile's smallest nodes, so the tiles of one near-duplicate group mostly emit the same edges.
    members = F.sort_array(F.collect_list(F.struct("node", "side", "value")))
    tiles = tiles.groupBy("tile").agg(members.alias("members"))

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batches(batch["members"], 32 * BLOCK_NODES):
                yield _prune_tiles(chunk, similarity)

    edges = (
        tiles.select("members")
        .mapInArrow(prune_batches, "node long, first long")
        .union(cores.select("node", "centre"))
    )
    return edges, cores.groupBy(F.col("centre").alias("node")).agg(
        F.count("*").alias("centrality")
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )


def _prune_tiles(tiles: pa.ListArray, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Compare each tile's members at increasing offsets, skipping connected pairs, and return spanning edges."""
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    node = members.field("node").to_numpy()
    side = members.field("side").to_numpy()
    sketches = _sketches_to_matrix(members.field("value"))
    ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    labels = np.arange(len(node))
    left = np.arange(len(node))
    for offset in range(1, sizes.max()):
        left = left[left + offset < ends[left]]
        right = left + offset
        compare_mask = (labels[left] != labels[right]) & should_compare(
            side[left], side[right]
        )
        labels = merge_labels(
            labels,
            *similarity.survivors(sketches, left[compare_mask], right[compare_mask]),
        )
    is_non_root = node != node[labels]
    return pa.record_batch(
        {"node": node[is_non_root], "first": node[labels[is_non_root]]}
    )


def _text_block_count(spark: SparkSession) -> Column:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallel_blocks = F.least(
        F.ceil(F.count("*") / SMALLEST_BLOCK), F.lit(2 * math.isqrt(num_partitions))
    )
    return F.greatest(
        F.ceil(F.count("*") / BLOCK_NODES),
        F.ceil(F.sum("bytes") / BLOCK_BYTES),
        parallel_blocks,
    )


def _count_tile_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Per tile, return each linked ``node``, its count of ``linked`` documents and its component root, ``first``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node, side, copies = (
            tile[name].to_numpy() for name in ("node", "side", "copies")
        )
        links = similarity.links(tile["value"].combine_chunks()) & should_compare(
            side[:, None], side
        )
        roots = node[merge_labels(np.arange(len(node)), *np.nonzero(np.triu(links)))]
        link_counts = links @ copies
        return pa.table({"node": node, "first": roots, "linked": link_counts}).filter(
            link_counts > 0
        )

    tiles = tiles.select("tile", "node", "side", "copies", "value").groupBy("tile")
    return tiles.applyInArrow(compare_tile, "node long, first long, linked long")


def _count_core_links(cores: DataFrame, members: DataFrame) -> DataFrame:
    """Count links within cores, which no tile covers. Each node links to all its core's documents except its own."""
    core_counts = cores.join(members.select("node", "copies"), "node")
    core_counts = with_group_totals(core_counts, ["group"], {"total": F.sum("copies")})
    return core_counts.select(
        "node", "centre", (F.col("total") - F.col("copies")).alias("linked")
    ).filter("linked > 0")


def _build_clusters(nodes: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_id``, ``class_size`` and ``leads`` for each digest with a near or exact duplicate.

    ``leads`` marks the cluster's representative.
    """
    link_counts = verified_links.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = connected_components(verified_links.select("node", "first"))
    n_links = F.coalesce("linked", F.lit(0)) + F.col("copies") - 1
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .filter(n_links > 0)
    )
    group = F.coalesce("component", "node").alias("group")
    linked_nodes = materialize(
        linked_nodes.select("digest", "id", "copies", n_links.alias("n_links"), group)
    )
    representative = F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias(
        "leader"
    )
    clusters = materialize(
        linked_nodes.groupBy("group").agg(
            representative, F.sum("copies").alias("class_size")
        )
    )
    is_representative = (F.col("digest") == F.col("leader.digest")).alias("leads")
    joined = skew_safe_join(linked_nodes, clusters, ["group"])
    return materialize(
        joined.select(
            "digest",
            "n_links",
            F.col("leader.id").alias("class_id"),
            "class_size",
            is_representative,
        )
    )
