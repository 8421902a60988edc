"""A word-level suffix automaton that tracks the first document containing each substring."""

import pickle
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import zstandard

# Words are never empty, so this sentinel prevents matches from crossing passage boundaries.
_END_OF_PASSAGE = b""


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix links, longest substring lengths and first document ids."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    earliest: list[int]

    @classmethod
    def build(
        cls, passages: Iterable[tuple[int, Sequence[bytes]]]
    ) -> "SuffixAutomaton":
        """Build an automaton from `(doc_id, words)` passages sorted by ascending document id."""
        transitions, links, lengths, first_doc_ids = automaton = cls(
            [{}], [-1], [0], [0]
        )
        vocabulary: dict[bytes, bytes] = {}
        last = 0
        for doc_id, words in passages:
            for word in (*map(vocabulary.setdefault, words, words), _END_OF_PASSAGE):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state >= 0:
                    links[last] = automaton._state_ending_with(state, word)
        return automaton

    def _state_ending_with(self, state: int, word: bytes) -> int:
        """Find or clone the state whose longest substring is that of `state` plus `word`."""
        transitions, links, lengths, first_doc_ids = self
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_doc_ids.append(first_doc_ids[target])
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def matching_statistics(self, words: Iterable[bytes], before: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id less than `before` are matched.
        """
        transitions, links, lengths, first_doc_ids = self
        match_lengths, state, match_length = [], 0, 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc_ids[target] < before:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths

    def to_bytes(self) -> bytes:
        return zstandard.compress(pickle.dumps(tuple(self)), 1)

    @classmethod
    def from_bytes(cls, content: bytes) -> "SuffixAutomaton":
        return cls(*pickle.loads(zstandard.decompress(content)))
