"""Inner product search over a block of integer vectors, pruned with bounds from per-segment statistics.

On a segment of w components, the inner product of two vectors is w times the product of their means, plus the inner
product of their mean-centred residuals. By the Cauchy-Schwarz inequality, the magnitude of the latter is at most w
times the product of their standard deviations. Summing over the segments gives lower and upper bounds on the score,
and finer segments never loosen those bounds.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

_FINEST_WIDTH, _PARTS_PER_SEGMENT = 2, 4
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 64, 2048
# Bounds are widened by this fraction of the product of the two norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9


class SegmentStats(NamedTuple):
    """Per-segment mean and standard deviation of each vector, both scaled by the square root of the segment width."""

    means: np.ndarray
    deviations: np.ndarray


class SegmentIndex:
    """Equal-length vectors with precomputed segment statistics, ordered from the coarsest level to the finest."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        values = vectors.astype(np.float64)
        self.norms = np.linalg.norm(values, axis=1)
        widths = [_FINEST_WIDTH]
        while widths[-1] * _PARTS_PER_SEGMENT < vectors.shape[1]:
            widths.append(widths[-1] * _PARTS_PER_SEGMENT)
        self.levels = [
            _compute_segment_stats(values, width) for width in reversed(widths)
        ]

    def __len__(self) -> int:
        return len(self.vectors)


def compute_score_bounds(
    anchors: SegmentIndex,
    group: np.ndarray,
    rows: SegmentIndex,
    chunk: np.ndarray,
    level: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the score of each anchor in ``group`` against each row in ``chunk``."""
    anchor_stats = anchors.levels[level]
    row_stats = rows.levels[level]
    centre = anchor_stats.means[group] @ row_stats.means[chunk].T
    radius = anchor_stats.deviations[group] @ row_stats.deviations[chunk].T
    radius += _BOUND_TOLERANCE * anchors.norms[group].max() * rows.norms[chunk]
    return centre - radius, centre + radius


def top_k_per_band(
    anchors: SegmentIndex,
    rows: SegmentIndex,
    pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    lows: np.ndarray,
    highs: np.ndarray,
    count: int,
) -> Iterator[np.ndarray]:
    """Yield the top ``count`` rows in each score band of each anchor, breaking ties by lowest row index.

    ``lows`` and ``highs`` have one row per anchor and one column per band. Each yielded array has four rows: anchor,
    band, row and score. Once a band is full, its floor is raised to its lowest retained score, so the bounds prune
    progressively more pairs.
    """
    num_bands = lows.shape[1]
    for group in _chunks(len(anchors), _ANCHORS_AT_ONCE):
        floors, ceilings = lows[group], highs[group]
        top_k = np.empty((3, 0), np.int64)
        for chunk in _chunks(len(rows), _ROWS_AT_ONCE):
            floor, ceiling = _enclosing_score_range(floors, ceilings)
            candidates = pair_filter(group, chunk)
            for level in range(len(rows.levels)):
                active_rows = candidates.any(axis=0)
                if not active_rows.all():
                    chunk, candidates = chunk[active_rows], candidates[:, active_rows]
                lower, upper = compute_score_bounds(anchors, group, rows, chunk, level)
                candidates &= (upper >= floor) & (lower <= ceiling)

            anchor_idx, row_idx = np.nonzero(candidates)
            scores = np.concatenate(
                [
                    _scores(anchors, anchor, rows, chunk[mask])
                    for anchor, mask in zip(group, candidates)
                ]
            )
            pair_idx, band_idx = np.nonzero(
                (floors[anchor_idx] <= scores[:, None])
                & (scores[:, None] <= ceilings[anchor_idx])
            )
            top_k = np.hstack(
                [
                    top_k,
                    [
                        anchor_idx[pair_idx] * num_bands + band_idx,
                        chunk[row_idx[pair_idx]],
                        scores[pair_idx],
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
            floors.flat[top_k[0, rank == count]] = top_k[2, rank == count]
            top_k = top_k[:, rank <= count]
        yield np.stack(
            [group[top_k[0] // num_bands], top_k[0] % num_bands, top_k[1], top_k[2]]
        )


def _compute_segment_stats(values: np.ndarray, width: int) -> SegmentStats:
    segments = np.pad(values, ((0, 0), (0, -values.shape[1] % width))).reshape(
        len(values), -1, width
    )
    return SegmentStats(
        np.sqrt(width) * segments.mean(axis=2), np.sqrt(width) * segments.std(axis=2)
    )


def _chunks(count: int, size: int) -> list[np.ndarray]:
    return np.split(np.arange(count), range(size, count, size))


def _enclosing_score_range(
    floors: np.ndarray, ceilings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range enclosing each anchor's bands. A band that ends at an int64 limit is unbounded on that side."""
    is_nonempty = floors <= ceilings
    floor = np.where(floors == LOWEST_SCORE, -np.inf, floors).min(
        axis=1, where=is_nonempty, initial=np.inf
    )
    ceiling = np.where(ceilings == HIGHEST_SCORE, np.inf, ceilings).max(
        axis=1, where=is_nonempty, initial=-np.inf
    )
    return floor[:, None], ceiling[:, None]


def _scores(
    anchors: SegmentIndex, anchor: int, rows: SegmentIndex, chosen: np.ndarray
) -> np.ndarray:
    """Compute exact inner products. If int64 might overflow, use Python integers and clip the result."""
    if anchors.norms[anchor] * rows.norms[chosen].max(initial=0) < HIGHEST_SCORE / 2:
        return rows.vectors[chosen] @ anchors.vectors[anchor]
    exact_scores = rows.vectors[chosen].astype(object) @ anchors.vectors[anchor].astype(
        object
    )
    return exact_scores.clip(LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
