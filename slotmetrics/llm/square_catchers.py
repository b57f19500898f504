"""Online detection of runs (maximal repetitions) in a word sequence, based on Kosolobov's catchers (2015).

The sequence is divided into aligned dyadic blocks of 1, 2, 4, ... words. Each completed block has a square detector
(a "catcher") that tracks the longest suffix of the text matching the words at the block's start. When that suffix
covers half of the words since the block's start, they form a square. When two blocks merge into one of twice the size,
the left detector covers the merged block and the right one expires soon after, or immediately if its block is a single
word. Only a few detectors of each size are therefore live at a time.

A run of three or more periods always contains a square that starts at a block of roughly the period's size, so no run
is missed. That square is extended to the left, and the run then grows with each word that continues its period. Time
complexity is O(n log n) in the worst case and close to linear for prose.
"""

import math
from collections.abc import Hashable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

MIN_REPEATS = 3


class Run(NamedTuple):
    """A maximal repetition: a span from ``start`` that no adjacent word can extend with the same minimal period."""

    start: int
    length: int
    period: int


class _SquareDetector:
    """Matches suffixes of the text against the words from ``start`` on, using Knuth-Morris-Pratt."""

    __slots__ = ("start", "borders")

    def __init__(self, start: int):
        self.start = start
        self.borders: dict[int, int] = {}

    def reach(self, min_repeats: int) -> float:
        """Return the maximum square length to detect. A run with a longer period contains a larger block's start."""
        block_size = self.start & -self.start or math.inf
        return 4 * (block_size - 1) / (min_repeats - 2)

    def advance(self, words: list[Hashable]) -> int:
        """Consume the last word and return the length of the suffix that now matches the words at ``start``."""
        start = self.start
        borders = self.borders
        word = words[-1]
        length = len(words) - start
        match_length = borders.get(length - 1, 0)
        while words[start + match_length] != word:
            if not match_length:
                return 0
            match_length = borders.get(match_length, 0)
        borders[length] = match_length + 1
        return match_length + 1


def detect_runs(
    stream: Iterable[Hashable], min_repeats: int, min_length: int
) -> Iterator[Run]:
    """Yield each run of at least ``min_repeats`` periods and ``min_length`` words as soon as it ends."""
    words: list[Hashable] = []
    active: list[_SquareDetector] = []
    # Detectors with no current match are skipped until their first word recurs.
    idle_by_word: dict[Hashable, list[_SquareDetector]] = {}
    start_by_period: dict[int, int] = {}

    for position, word in enumerate(chain(stream, [object()])):
        words.append(word)
        if start_by_period:
            for period in [
                period for period in start_by_period if words[position - period] != word
            ]:
                start = start_by_period.pop(period)
                if position - start >= max(min_length, min_repeats * period):
                    yield Run(start, position - start, period)

        if active or word in idle_by_word:
            candidates = active + idle_by_word.pop(word, [])
            active = []
            for detector in candidates:
                length = position + 1 - detector.start
                if length > detector.reach(min_repeats):
                    continue
                if match_length := detector.advance(words):
                    active.append(detector)
                else:
                    idle_by_word.setdefault(words[detector.start], []).append(detector)
                # A square with the same period as an open run is part of that run.
                if 2 * match_length == length and match_length not in start_by_period:
                    start_by_period[match_length] = _extend_run_left(
                        words, detector.start, match_length
                    )

        if position % 2 == 0:
            idle_by_word[word] = [_SquareDetector(position)]


def _extend_run_left(words: list[Hashable], start: int, period: int) -> int:
    while start and words[start - 1] == words[start - 1 + period]:
        start -= 1
    return start
