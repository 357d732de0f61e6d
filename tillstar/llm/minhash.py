"""Shingling, circulant MinHash signatures, and clustering by exact Jaccard similarity within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tillstar.llm import batches

# Shingles are hashed to positions of this many bits, which form the domain of the permutations.
_POSITION_BITS = 20
_SHINGLES_PER_STEP = 1024
# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length `arrays` element-wise into order-dependent 64-bit hashes."""
    hashes = np.zeros(len(arrays[0]), np.uint64)
    for values in arrays:
        hashes = (hashes ^ values) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct, ASCII-lowercased shingles of `width` words as sorted 64-bit fingerprints.

    A text shorter than `width` words produces one shingle. A text with no words produces none.
    """
    words, text_idx = batches.split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    for hashes in np.split(
        word_hashes[encoded.indices.to_numpy()],
        batches.offsets(text_idx, len(texts))[1:-1],
    ):
        span = max(min(width, len(hashes)), 1)
        shingles = np.sort(
            _combine_hashes(
                [
                    hashes[offset : len(hashes) - span + 1 + offset]
                    for offset in range(span)
                ]
            )
        )
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


class CirculantMinHash:
    """C-MinHash (Li and Li, 2021), which uses two permutations instead of classical MinHash's one per hash value.

    The first permutation shuffles a set's positions. Signature element k is the minimum, over those positions, of the
    second permutation circularly shifted by k. All shifts of one position therefore form a contiguous slice of the
    second permutation.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        self._bands, self._rows = bands, rows
        self.scatter, self.ranks = (
            rng.permutation(2**_POSITION_BITS).astype(np.uint32) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.concatenate([self.ranks, self.ranks[: bands * rows - 1]]), bands * rows
        )

    def positions(self, shingles: np.ndarray) -> np.ndarray:
        return self.scatter[shingles >> np.uint64(64 - _POSITION_BITS)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.positions(shingles)
        offsets = range(0, len(positions), _SHINGLES_PER_STEP)
        return np.min(
            [
                self._shifts[positions[i : i + _SHINGLES_PER_STEP]].min(axis=0)
                for i in offsets
            ],
            axis=0,
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        band_rows = self.signature(shingles).reshape(self._bands, self._rows).T
        return _combine_hashes(
            [np.arange(1, self._bands + 1, dtype=np.uint64), *band_rows]
        ).view(np.int64)


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, min_percent: int, visitors: int = 0
) -> np.ndarray:
    """Merge the clusters of any two sets with Jaccard similarity of at least `min_percent`, keeping the lowest label.

    A pair is skipped if it is already in one cluster, or if either set shares too few shingles with all other sets
    combined. This avoids all-pairs intersections for large clusters of near-duplicates and for texts with shared
    boilerplate. The last `visitors` sets are probe-only: they are compared with the earlier sets but not each other.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = [
        ids[doc_freqs[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    shared_sizes = np.array([len(ids) for ids in shared])

    def meets_threshold(
        overlap: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (overlap > 0) & (
            100 * overlap >= min_percent * (sizes[i] + sizes[candidates] - overlap)
        )

    labels = labels.copy()
    last_seen_in = np.full(len(doc_freqs), -1)
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(labels[: min(i, len(sets) - visitors)] != labels[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_sizes[i], shared_sizes[candidates]), i, candidates
            )
        ]
        if len(candidates):
            last_seen_in[shared[i]] = i
            in_both = last_seen_in[np.concatenate([shared[j] for j in candidates])] == i
            overlaps = np.add.reduceat(
                in_both, np.cumsum(shared_sizes[candidates]) - shared_sizes[candidates]
            )
            merged_labels = np.append(
                labels[candidates[meets_threshold(overlaps, i, candidates)]], labels[i]
            )
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels
