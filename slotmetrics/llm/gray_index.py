"""A hierarchical index for Hamming distance search within a single task (based on Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray code order differ in few bits. Each node merges two adjacent nodes and
stores the bits shared by all its descendants as a mask and a pattern. The distance between two nodes' patterns
on their common mask is a lower bound for all their members, and it never decreases further down the tree, so a
node pair is pruned as soon as it exceeds the maximum distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_STEP = 1 << 15


class _Level(NamedTuple):
    """One level of the tree. Node ``i`` is the parent of nodes ``2i`` and ``2i + 1`` in the level below."""

    mask: np.ndarray
    pattern: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray

    def parents(self) -> "_Level":
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(
            mask,
            self.pattern[left] & mask,
            self.first_group[left],
            self.last_group[right],
        )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit value in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index over grouped unsigned fingerprints. Only fingerprints in the same group are compared."""

    def __init__(self, groups: np.ndarray, fingerprints: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), groups))
        groups = groups[self._order]
        self._levels = [
            _Level(
                ~np.zeros_like(fingerprints), fingerprints[self._order], groups, groups
            )
        ]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(self._levels[-1].parents())

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of every pair within ``max_distance`` exactly once, in batches of bounded size."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield self._order[left[left != right]], self._order[
                    right[left != right]
                ]
                continue
            left, right = _candidate_child_pairs(
                self._levels[height - 1], left, right, max_distance
            )
            for start in range(0, len(left), _PAIRS_PER_STEP):
                batch = slice(start, start + _PAIRS_PER_STEP)
                stack.append((height - 1, left[batch], right[batch]))

    def clusters(self, max_distance: int) -> np.ndarray:
        """Return the lowest index in each fingerprint's connected component, without storing the pairs."""
        roots = np.arange(len(self._order))
        for left, right in self.near_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, compressed := roots[roots]):
                    roots = compressed
        return roots


def _candidate_child_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the child pairs that share a group and are within ``max_distance`` on their common mask."""
    left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
    right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
    is_valid = (left <= right) & (right < len(level.mask))
    left, right = left[is_valid], right[is_valid]
    diff_bits = (
        (level.pattern[left] ^ level.pattern[right])
        & level.mask[left]
        & level.mask[right]
    )
    is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
        level.last_group[left] >= level.first_group[right]
    )
    return left[is_candidate], right[is_candidate]
