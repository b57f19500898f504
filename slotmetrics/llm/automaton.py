"""A generalised suffix automaton (Blumer et al., 1985) over the words of test items."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

_ROOT_STATE = 0
_NO_STATE = -1


class SuffixAutomaton:
    """Recognises every n-gram of every item and reports those that are long enough to count as a match.

    Words are integer IDs. ``ngram_sizes`` gives the number of consecutive words required to match each item. All
    tables are flat arrays whose size is linear in the total number of words.
    """

    def __init__(self, items: Sequence[Sequence[int]], ngram_sizes: Sequence[int]):
        transitions, links, lengths = _build_suffix_automaton(items)
        self._links = array("i", links)
        self._lengths = array("i", lengths)
        self._move_starts = array("i", accumulate(map(len, transitions), initial=0))
        self._move_words = array(
            "i", (word for state in transitions for word in sorted(state))
        )
        self._move_targets = array(
            "i", (state[word] for state in transitions for word in sorted(state))
        )

        items_by_ngram = defaultdict(set)
        for item_index, (item, ngram_size) in enumerate(zip(items, ngram_sizes)):
            for state in self._window_states(transitions, item, ngram_size):
                items_by_ngram[state, ngram_size].add(item_index)
        ngrams = sorted(items_by_ngram)
        self._mark_starts = array(
            "i",
            (bisect_left(ngrams, (state,)) for state in range(len(transitions) + 1)),
        )
        self._mark_lengths = array("i", (ngram_size for _, ngram_size in ngrams))
        self._owner_starts = array(
            "i", accumulate((len(items_by_ngram[ngram]) for ngram in ngrams), initial=0)
        )
        self._owners = array(
            "i",
            (item_index for ngram in ngrams for item_index in items_by_ngram[ngram]),
        )

        # Output links: the nearest state on each state's suffix-link path, itself included, at which an n-gram ends.
        self._marked = array("i", [_ROOT_STATE]) * len(transitions)
        for state in sorted(range(1, len(transitions)), key=lengths.__getitem__):
            has_output = self._mark_starts[state] < self._mark_starts[state + 1]
            self._marked[state] = state if has_output else self._marked[links[state]]

    @classmethod
    def from_tables(cls, tables: dict[str, array]) -> "SuffixAutomaton":
        """Rebuild an automaton from its attribute arrays, which, unlike the class, can be sent with standard pickle."""
        automaton = cls.__new__(cls)
        vars(automaton).update(tables)
        return automaton

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Scan the words, tracking the longest match, and yield ``(start, end, ngram_id)`` for each matching n-gram."""
        offsets = self._move_starts
        labels = self._move_words
        targets = self._move_targets
        state, length = _ROOT_STATE, 0
        for end, word in enumerate(words, 1):
            while True:
                stop = offsets[state + 1]
                transition = bisect_left(labels, word, offsets[state], stop)
                if transition < stop and labels[transition] == word:
                    state, length = targets[transition], length + 1
                    break
                if state == _ROOT_STATE:
                    break
                state = self._links[state]
                length = self._lengths[state]
            output_state = self._marked[state]
            while output_state != _ROOT_STATE:
                for ngram_id in range(
                    self._mark_starts[output_state], self._mark_starts[output_state + 1]
                ):
                    if self._mark_lengths[ngram_id] <= length:
                        yield end - self._mark_lengths[ngram_id], end, ngram_id
                output_state = self._marked[self._links[output_state]]

    def owners(self, ngram_id: int) -> Sequence[int]:
        """Return the indices of the items that contain the given n-gram."""
        return self._owners[
            self._owner_starts[ngram_id] : self._owner_starts[ngram_id + 1]
        ]

    def _window_states(
        self, transitions: list[dict], item: Sequence[int], ngram_size: int
    ) -> Iterator[int]:
        state = _ROOT_STATE
        for end, word in enumerate(item, 1):
            state = transitions[state][word]
            while self._lengths[self._links[state]] >= ngram_size:
                state = self._links[state]
            if end >= ngram_size:
                yield state


def _build_suffix_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict], list[int], list[int]]:
    """Return each state's transitions, its suffix link, and the length of the longest n-gram that reaches it."""
    transitions = [{}]
    links = [_NO_STATE]
    lengths = [0]

    def add_state(state_transitions: dict, link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state reached on ``word``, cloning it first if it also represents longer n-grams."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state != _NO_STATE and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = _ROOT_STATE
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, _ROOT_STATE, lengths[last] + 1)
            while state != _NO_STATE and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state != _NO_STATE:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, lengths
