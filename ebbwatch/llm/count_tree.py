"""An in-memory R-tree over the count vectors of a few hundred shingle sets, searched by one task.

Shingles are hashed into buckets, and each set is represented by its vector of per-bucket counts.
The sum of the element-wise minimum of two vectors is an upper bound on the overlap of their sets.
The same sum against a bounding box's upper corner bounds the overlap with every set in that box.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from ebbwatch.llm.words import parent_indices

GROUPS = 256
_FANOUT = 8


class CountTree:
    """A packed R-tree, in which each node bounds `_FANOUT` consecutive nodes of the level below.

    Args:
        sets: The sorted shingle hashes of each set. Hashes unique to one set may be omitted.
        sizes: The full size of each set, including omitted hashes.
        threshold: The minimum Jaccard similarity for two sets to match.
    """

    def __init__(
        self, sets: list[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self._sets = sets
        self._sizes = sizes
        self._threshold = threshold
        flat_indices = (
            parent_indices([len(hashes) for hashes in sets]) * GROUPS
            + np.concatenate(sets) % GROUPS
        )
        counts = np.bincount(flat_indices, minlength=len(sets) * GROUPS).reshape(
            -1, GROUPS
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._leaves = self._packing_order(np.arange(len(sets)))

        # Each level stores the upper corner and the minimum set size of each bounding box.
        self._levels = [(self._points[self._leaves], sizes[self._leaves])]
        while len(self._levels[0][1]) > _FANOUT:
            corners, min_sizes = self._levels[0]
            offsets = np.arange(0, len(min_sizes), _FANOUT)
            parent_level = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                min_sizes, offsets
            )
            self._levels.insert(0, parent_level)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the other sets that could match set `probe`, highest similarity bound first."""
        point = self._points[probe]
        size = self._sizes[probe]
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            can_match = self._is_enough(
                max_overlap, size + np.maximum(min_sizes[nodes], max_overlap)
            )
            nodes = nodes[can_match]
            max_overlap = max_overlap[can_match]
        indices = self._leaves[nodes]
        indices = indices[np.argsort(-max_overlap / (size + self._sizes[indices]))]
        return indices[indices != probe]

    def verify(self, left: int, right: int) -> float | None:
        """Return the exact Jaccard similarity of two sets, or None if it is below the threshold."""
        left_set = self._sets[left]
        right_set = self._sets[right]
        overlap = np.count_nonzero(
            right_set.take(np.searchsorted(right_set, left_set), mode="clip")
            == left_set
        )
        size_sum = self._sizes[left] + self._sizes[right]
        return (
            overlap / (size_sum - overlap)
            if self._is_enough(overlap, size_sum)
            else None
        )

    def _is_enough(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray:
        union = size_sum - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _packing_order(self, indices: np.ndarray) -> np.ndarray:
        """Order sets by recursively splitting the widest dimension at a node boundary."""
        if len(indices) <= _FANOUT:
            return indices
        points = self._points[indices]
        indices = indices[
            np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
        ]
        split_index = 1 << ((len(indices) - 1).bit_length() - 1)
        return np.concatenate(
            [self._packing_order(part) for part in np.split(indices, [split_index])]
        )
