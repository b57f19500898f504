"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored in sorted hash arrays.

An n-gram packs up to four 16-bit symbols into one integer, with the last symbol in the lowest bits. Languages are
split into small groups. Each group shares one sorted hash array per order, with a value column per language, so a
single lookup serves several models. Capping the group size keeps memory proportional to the number of n-grams.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

MAX_ORDER = 4
LANGUAGES_PER_ARRAY = 4
SYMBOL_BITS = 16
_WORD_BOUNDARY = 1
_CHARACTERS_PER_STEP = 1 << 17
# Multiplying by an odd constant mixes the bits and is invertible, so n-gram hashes never collide.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SymbolStream:
    """Texts encoded as one sequence of lower-case letters and marks, with a single boundary symbol between words."""

    def __init__(self, texts: Sequence[bytes]):
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, padded)])[:-1]

        occurrences = np.bincount(code_points)
        symbol_table = np.zeros(len(occurrences), np.uint16)
        is_letter = np.zeros(len(occurrences), bool)
        for code_point in np.flatnonzero(occurrences).tolist():
            symbol_table[code_point], is_letter[code_point] = (
                _encode_symbol(chr(code_point)),
                chr(code_point).isalpha(),
            )
        symbols = symbol_table.take(code_points)
        keep_mask = symbols != _WORD_BOUNDARY
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets] = True

        self.has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets)
        # A text's leading boundary symbol is only used as context, so it produces no n-gram.
        self.lengths = np.add.reduceat(keep_mask, offsets, dtype=np.int64) - 1
        self._symbols = symbols[keep_mask]

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the n-gram ending at each symbol and the index of the text it belongs to."""
        all_text_ids = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths + 1
        )
        for start in range(0, len(all_text_ids), _CHARACTERS_PER_STEP):
            overlap = min(start, order)
            symbols = self._symbols[
                start - overlap : start + _CHARACTERS_PER_STEP
            ].astype(np.uint64)
            text_ids = all_text_ids[start - overlap : start + _CHARACTERS_PER_STEP]
            ngrams = symbols.copy()
            for lag in range(1, order):
                ngrams[lag:] |= (symbols[:-lag] << np.uint64(SYMBOL_BITS * lag)) * (
                    text_ids[lag:] == text_ids[:-lag]
                )
            is_target = np.concatenate([[False], text_ids[1:] == text_ids[:-1]])
            is_target[:overlap] = False
            yield ngrams[is_target], text_ids[is_target]


class SortedHashArray:
    """Distinct integer keys sorted by hash, with a directory that maps each hash prefix to its start offset."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys[np.argsort(keys * _HASH_MULTIPLIER)]
        self._hashes = np.append(self.keys * _HASH_MULTIPLIER, ~np.uint64(0))
        self._shift = np.uint64(62 - len(keys).bit_length())
        bucket_starts = (
            np.arange(1 << (64 - int(self._shift)), dtype=np.uint64) << self._shift
        )
        self._directory = np.searchsorted(self._hashes, bucket_starts).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or ``len(self.keys)`` if the key is missing."""
        hashes = keys * _HASH_MULTIPLIER
        indices = self._directory.take((hashes >> self._shift).view(np.int64))
        unresolved = np.flatnonzero(self._hashes.take(indices) != hashes)
        probing = unresolved
        while len(probing := probing[self._hashes[indices[probing]] < hashes[probing]]):
            indices[probing] += 1
        indices[unresolved[self._hashes[indices[unresolved]] != hashes[unresolved]]] = (
            len(self.keys)
        )
        return indices


class NgramCounts(NamedTuple):
    """Counts per (language, key) pair, stored as parallel arrays."""

    language: np.ndarray
    key: np.ndarray
    count: np.ndarray

    def of_languages(self, first: int, size: int) -> Self:
        """Return the counts for ``size`` consecutive languages starting at ``first``, reindexed from 0."""
        in_range = (self.language >= first) & (self.language < first + size)
        return NgramCounts(
            self.language[in_range] - first, self.key[in_range], self.count[in_range]
        )


class NgramStats(NamedTuple):
    """Statistics over all n-grams of one order, which a model needs even if it stores only a pruned subset."""

    # Total count per context. Only includes the contexts of stored n-grams.
    contexts: NgramCounts
    # Count-of-counts: the number of n-grams that occur exactly once and exactly twice.
    rare: NgramCounts
    # Continuation counts: the number of distinct symbols that precede each lower-order n-gram.
    continuations: NgramCounts


class CharacterModels:
    """One character model per language, built from n-gram counts of the given order.

    If the counts were pruned, ``summary`` holds their statistics from before pruning.
    """

    def __init__(
        self,
        order: int,
        n_languages: int,
        language_ids: np.ndarray,
        ngram: np.ndarray,
        count: np.ndarray,
        summary: NgramStats | None = None,
    ):
        self.order = order
        self.languages = n_languages
        self.groups = []
        for first in range(0, n_languages, LANGUAGES_PER_ARRAY):
            size = min(LANGUAGES_PER_ARRAY, n_languages - first)
            group_stats = summary and NgramStats(
                *(counts.of_languages(first, size) for counts in summary)
            )
            self.groups.append(
                ModelGroup(
                    order,
                    size,
                    NgramCounts(language_ids, ngram, count).of_languages(first, size),
                    group_stats,
                )
            )

    def cross_entropies(self, stream: SymbolStream) -> np.ndarray:
        """Return the mean bits per symbol for each text and language, or 0 for a text with no symbols."""
        total_bits = np.zeros((len(stream.lengths), self.languages))
        for ngrams, text_ids in stream.ngrams(self.order):
            offsets = np.flatnonzero(np.diff(text_ids, prepend=-1))
            group_bits = [
                np.add.reduceat(group.bits(ngrams), offsets, dtype=np.float64)
                for group in self.groups
            ]
            total_bits[text_ids[offsets]] += np.hstack(group_bits)
        return total_bits / np.maximum(stream.lengths, 1)[:, None]


class ModelGroup:
    """Language models that share hash arrays, interpolated with a group of the next lower order."""

    def __init__(
        self,
        order: int,
        n_languages: int,
        stored: NgramCounts,
        summary: NgramStats | None = None,
    ):
        self.order = order
        language_ids, ngram, count = stored
        contexts, rare, continuations = summary or self._summarised(stored)
        self._ngrams = SortedHashArray(np.unique(ngram))
        self._contexts = SortedHashArray(np.unique(_context(ngram)))
        self._shorter = (
            ModelGroup(order - 1, n_languages, continuations) if order > 1 else None
        )

        n1, n2 = (
            np.bincount(
                rare.language, rare.count * (rare.key == frequency), n_languages
            )
            for frequency in (1, 2)
        )
        discount = np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.1, 0.9)[language_ids]
        context_idx = self._contexts.find(_context(ngram)), language_ids
        # The extra last row is a sentinel for missing keys.
        totals = np.zeros((len(self._contexts.keys) + 1, n_languages))
        totals[self._contexts.find(contexts.key), contexts.language] = contexts.count
        # The lower order gets the remaining mass: the discounts of stored n-grams plus the counts of pruned ones.
        backoff_mass = totals.copy()
        np.subtract.at(backoff_mass, context_idx, count - discount)
        self._backoff_bits = -np.log2(
            np.divide(
                backoff_mass, totals, np.ones_like(backoff_mass), where=totals > 0
            ),
            dtype=np.float32,
        )

        probs = np.ones((len(self._ngrams.keys) + 1, n_languages), np.float32)
        probs[:-1] = np.exp2(-self._backed_off(self._ngrams.keys))
        probs[self._ngrams.find(ngram), language_ids] += (count - discount) / totals[
            context_idx
        ]
        self._bits = -np.log2(probs)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given its context, per language."""
        indices = self._ngrams.find(ngrams)
        bits = self._bits.take(indices, axis=0)
        unseen = np.flatnonzero(indices == len(self._ngrams.keys))
        bits[unseen] = self._backed_off(ngrams[unseen])
        return bits

    def _summarised(self, counts: NgramCounts) -> NgramStats:
        language_ids, ngram, count = counts
        return NgramStats(
            _sum_counts(language_ids, _context(ngram), count),
            _sum_counts(language_ids[count <= 2], count[count <= 2]),
            _sum_counts(language_ids, self._without_oldest(ngram)),
        )

    def _backed_off(self, ngrams: np.ndarray) -> np.ndarray:
        lower_order_bits = (
            self._shorter.bits(self._without_oldest(ngrams))
            if self._shorter
            else SYMBOL_BITS
        )
        return (
            self._backoff_bits[self._contexts.find(_context(ngrams))] + lower_order_bits
        )

    def _without_oldest(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams & np.uint64((1 << SYMBOL_BITS * (self.order - 1)) - 1)


def _sum_counts(
    language_ids: np.ndarray, key: np.ndarray, weights: np.ndarray | None = None
) -> NgramCounts:
    pairs = np.stack([language_ids.astype(np.uint64), key.astype(np.uint64)])
    (pair_languages, pair_keys), inverse = np.unique(pairs, axis=1, return_inverse=True)
    return NgramCounts(
        pair_languages.astype(np.int64),
        pair_keys,
        np.bincount(inverse.ravel(), weights),
    )


def _context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> np.uint64(SYMBOL_BITS)


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _WORD_BOUNDARY
    code_point = ord(character.lower()[0])
    # Map the rare code points above 16 bits into the surrogate range, which never appears in decoded text.
    return code_point if code_point < 0x10000 else 0xD800 + code_point % 0x800
