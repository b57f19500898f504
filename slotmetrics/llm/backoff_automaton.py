"""An n-gram model as a weighted automaton with failure arcs (after Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each n-gram is an arc weighted by its smoothed log-probability.
A word with no matching arc follows the failure arc to the next shorter history and incurs the state's backoff
weight.

Smoothing uses Witten-Bell interpolation: a history seen T times reserves a pseudo-count equal to its number of
distinct successors. That number is estimated with Heaps' law as T to the power of ``novelty``, so the model depends
only on counts and each state's probabilities still sum to exactly 1. The empty history uses add-one smoothing over
the vocabulary plus a single unknown word.
"""

from itertools import pairwise

import numpy as np

ROOT = 0
_LANE_TOKENS = 256


class NgramTrie:
    """A trie of the distinct n-grams in a set of texts, with nodes numbered by length. Node 0 is the empty n-gram.

    ``tokens`` holds zero-based word IDs, and every text is terminated by the ``end`` token. That token also serves
    as each text's only initial history, so n-grams never cross text boundaries. A node's ``prefix`` is its n-gram
    without the last ``word``, and its ``suffix`` is its n-gram without the first.
    """

    def __init__(self, tokens: np.ndarray, end: int, order: int):
        self.end = end
        self.n_words = int(tokens.max()) + 1
        self.word = np.arange(-1, self.n_words, dtype=np.int32)
        self.prefix = self.suffix = np.full(self.n_words + 1, ROOT, np.int32)
        self._limits = [1, self.n_words + 1]

        # Node of the n-gram ending at each position, or the root if the text is still too short at that point.
        self.longest = tokens + 1
        for length in range(2, order + 1):
            prev_nodes = np.roll(self.longest, 1)
            positions = np.flatnonzero(
                (prev_nodes != ROOT) & ((np.roll(tokens, 1) != end) | (length == 2))
            )
            labels, label_ids = np.unique(
                prev_nodes[positions] * self.n_words + tokens[positions],
                return_inverse=True,
            )
            suffix = np.empty(len(labels), np.int32)
            suffix[label_ids] = self.longest[positions]
            self.prefix = np.append(
                self.prefix, (labels // self.n_words).astype(np.int32)
            )
            self.word = np.append(self.word, (labels % self.n_words).astype(np.int32))
            self.suffix = np.append(self.suffix, suffix)
            self.longest = np.full_like(tokens, ROOT)
            self.longest[positions] = label_ids + self._limits[-1]
            self._limits.append(len(self.word))

    @property
    def levels(self) -> list[slice]:
        """The slice of node IDs for each n-gram length, starting at 1."""
        return [slice(*bounds) for bounds in pairwise(self._limits)]

    def keys(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each node's words, which identifies the same n-gram across tries."""
        keys = np.zeros(len(self.word), np.uint64)
        for level in self.levels:
            keys[level] = (
                _splitmix64(keys[self.prefix[level]]) + word_hashes[self.word[level]]
            )
        return keys


class BackoffAutomaton:
    """The states and arcs reachable from a set of texts, built from the training ``counts`` of all their n-grams.

    ``counts`` has one entry per node; the root's entry is the total number of training tokens. ``vocabulary`` is the
    number of distinct tokens in the full training set.
    """

    def __init__(
        self, trie: NgramTrie, counts: np.ndarray, vocabulary: int, novelty: float
    ):
        reserved = np.maximum(counts, 1) ** novelty
        reserved[ROOT] = vocabulary + 1
        probability = np.full(len(counts), 1 / (vocabulary + 1))
        for level in trie.levels:
            history = trie.prefix[level]
            backoff = probability[trie.suffix[level]]
            probability[level] = (counts[level] + reserved[history] * backoff) / (
                counts[history] + reserved[history]
            )

        n_states = trie.levels[-1].start
        self.start = trie.end + 1 if trie.end + 1 < n_states else ROOT
        self.failures = trie.suffix[:n_states]
        self.failure_weights = np.log10(
            reserved[:n_states] / (counts[:n_states] + reserved[:n_states])
        )
        self.failure_weights[ROOT] += np.log10(probability[ROOT])

        # The node numbering already sorts arcs by state and word. The last label is a sentinel for binary search.
        arcs = np.flatnonzero(counts[1:]) + 1
        self.labels = np.append(
            trie.prefix[arcs].astype(np.int64) * trie.n_words + trie.word[arcs],
            2**63 - 1,
        )
        self.weights = np.log10(probability[arcs])
        self.targets = np.where(arcs < n_states, arcs, trie.suffix[arcs])
        self.targets[trie.word[arcs] == trie.end] = self.start
        self._end = trie.end
        self._n_words = trie.n_words
        self._memory = len(trie.levels) - 1

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the new states and the log10 probabilities.

        A word with no arc even at the root is out of vocabulary and resets the state to the root.
        """
        targets = np.full(len(words), ROOT)
        weights = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            query_labels = states * self._n_words + words[pending]
            arcs = np.searchsorted(self.labels, query_labels)
            found = self.labels[arcs] == query_labels
            targets[pending[found]] = self.targets[arcs[found]]
            weights[pending[found]] += self.weights[arcs[found]]
            weights[pending[~found]] += self.failure_weights[states[~found]]
            needs_backoff = ~found & (states != ROOT)
            pending = pending[needs_backoff]
            states = self.failures[states[needs_backoff]].astype(np.int64)
        return targets, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single stateful left-to-right pass.

        Tokens are split into vectorised lanes that advance in lockstep. A state depends only on the last few words,
        so a lane that warms up on the preceding tokens starts in exactly the state where the previous lane ends.
        """
        padded = np.pad(
            tokens,
            (self._memory, -len(tokens) % _LANE_TOKENS),
            constant_values=self._end,
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), self.start)
        weights = np.empty((self._memory + _LANE_TOKENS, len(lane_starts)))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(states, padded[lane_starts + offset])
        return weights[self._memory :].T.ravel()[: len(tokens)]


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, using its published constants."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
