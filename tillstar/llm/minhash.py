"""Shingling, MinHash signatures and pairwise comparisons for one bounded batch of the Jaccard join."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstar.llm.batches import lengths_to_offsets

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of MinHash values compared per pruning step.
_STEP = 32
# Maximum number of cells in each matrix used to count shared shingles.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``threshold`` or more.

    ``tolerance`` bounds the probability that a pair exactly at the threshold shares no LSH band. A pair is also
    pruned when its posterior probability of reaching the threshold falls below ``tolerance``. More similar pairs
    are far less likely to be missed.
    """

    threshold: float = 0.8
    words: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.words >= 1):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and a shingle needs a word"
            )

    @cached_property
    def band_rows(self) -> int:
        """Rows per LSH band, chosen so a pair at the threshold collides in a given band with probability about 1/3."""
        return min(max(round(math.log(1 / 3, self.threshold)), 1), 16)

    @cached_property
    def bands(self) -> int:
        return math.ceil(math.log(self.tolerance, 1 - self.threshold**self.band_rows))

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum number of matching values after each step for a pair's posterior to meet the tolerance.

        Implements the pruning from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
        Similarity Search" (2012), with a uniform prior. Only one byte of each value is stored, so unequal values
        collide with probability 1/256.
        """
        jaccard = (np.arange(4000) + 0.5) / 4000
        match_prob = jaccard + (1 - jaccard) / 256
        n_hashes = self.bands * self.band_rows
        min_matches = []
        for start in range(0, n_hashes, _STEP):
            n_compared = min(start + _STEP, n_hashes)
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, jaccard >= min(self.threshold, jaccard[-1])].sum(
                axis=1
            ) / likelihood.sum(axis=1)
            min_matches.append(int(np.argmax(posterior >= self.tolerance)))
        return min_matches

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, including duplicates, and the shingle count of each text."""
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        vocabulary = (
            pc.utf8_lower(words.dictionary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        codes = words.indices.to_numpy()
        non_empty = (vocabulary != b"")[codes]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes[non_empty]]
        text_ids = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
        lengths = np.bincount(text_ids, minlength=len(texts))

        # Zero-pad each text so that a text shorter than the shingle size still produces one shingle.
        padding = self.words
        padded = np.zeros(len(hashes) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(hashes)) + padding * text_ids] = hashes
        rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.words):
            rolling_hashes *= _MULTIPLIER
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        counts = np.maximum(lengths - self.words + 1, 1)
        shifts = (lengths_to_offsets(lengths + padding) - lengths_to_offsets(counts))[
            :-1
        ]
        return (
            _mix_bits(
                rolling_hashes[np.arange(counts.sum()) + np.repeat(shifts, counts)]
            ),
            counts,
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``sketch`` (one byte per MinHash value) and LSH ``buckets`` (one per band)."""
        shingles, counts = self.shingles(texts)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        starts = lengths_to_offsets(counts)[:-1]
        signatures = np.zeros((self.bands * self.band_rows, len(texts)), np.uint64)
        factors = _mix_bits(np.arange(1, len(signatures) + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(hashes)
        for row, factor in zip(signatures, factors):
            row[:] = np.minimum.reduceat(
                np.multiply(hashes, factor, out=permuted), starts
            )

        signatures = _mix_bits(np.ascontiguousarray(signatures.T))
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = buckets * _MULTIPLIER + signatures[:, row :: self.band_rows]
        sketches = pa.array(map(bytes, signatures.astype(np.uint8)), pa.binary())
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.bands
        columns = [
            sketches,
            pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
        ]
        return pa.StructArray.from_arrays(columns, ["sketch", "buckets"])

    def survivors(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass every pruning step. Most dissimilar pairs are pruned in the first."""
        matches = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.least_matches):
            chunk = sketches[:, step * _STEP : (step + 1) * _STEP]
            matches += (chunk[left] == chunk[right]).sum(axis=1, dtype=np.int32)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            if not len(left):
                break
        return left, right

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the boolean adjacency matrix of the similarity graph, without self-loops."""
        return (self.indexes(texts) >= self.threshold) & ~np.eye(len(texts), dtype=bool)

    def clique_of_first(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts close enough to the first to be pairwise similar by the triangle inequality."""
        return self.indexes(texts)[0] > (1 + self.threshold) / 2

    def class_of_first(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the first text's connected component in the similarity graph of ``texts``."""
        return (
            merge_labels(np.arange(len(texts)), *np.nonzero(np.triu(self.links(texts))))
            == 0
        )

    def indexes(self, texts: pa.Array) -> np.ndarray:
        """Compute the pairwise Jaccard similarity matrix from exact counts of distinct and shared shingles."""
        shingles, counts = self.shingles(texts)
        codes = (
            pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        flat_indices = np.sort(
            codes * len(texts) + np.repeat(np.arange(len(texts)), counts)
        )
        shingle_ids, text_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
        )
        set_sizes = np.bincount(text_ids, minlength=len(texts))
        doc_freq = np.bincount(shingle_ids)
        is_shared = doc_freq[shingle_ids] > 1
        column_ids = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
        text_ids = text_ids[is_shared]

        intersections = np.zeros((len(texts), len(texts)))
        n_columns = np.count_nonzero(doc_freq > 1)
        width = max(_MATRIX_CELLS // len(texts), 1)
        for start in range(0, n_columns, width):
            chunk = slice(*np.searchsorted(column_ids, [start, start + width]))
            matrix = np.zeros((len(texts), min(width, n_columns - start)), np.float32)
            matrix[text_ids[chunk], column_ids[chunk] - start] = 1
            intersections += matrix @ matrix.T
        np.fill_diagonal(intersections, set_sizes)
        return intersections / (set_sizes[:, None] + set_sizes - intersections)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each pair of rows (union-find). A label is the lowest row index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        left_labels = labels[left]
        right_labels = labels[right]
        np.minimum.at(
            labels,
            np.maximum(left_labels, right_labels),
            np.minimum(left_labels, right_labels),
        )
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))
