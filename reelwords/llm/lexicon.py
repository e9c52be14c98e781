"""Fuzzy matching of words against a lexicon using a Levenshtein automaton over a trie."""

from collections.abc import Sequence

import numpy as np

from reelwords.llm.words import TokenizedTexts

STEM_WILDCARD = "*"

_LETTERS_PER_EDIT = 4
_DEAD, _START, _UNSEEN = 0, 1, -1


class LexiconAutomaton:
    """A lazily built DFA that intersects a word's Levenshtein automaton with the trie of lexicon terms.

    Each state is the set of trie nodes reachable from the input so far, with the minimum edit distance to each.
    Transitions are computed on first use and cached, so all words in a chunk advance with one table lookup per
    character. A term allows one edit per four characters, up to ``max_edits``. A term ending in ``STEM_WILDCARD``
    allows no edits and matches any word with that prefix.
    """

    def __init__(self, terms: Sequence[str], max_edits: int) -> None:
        alphabet = sorted(
            {ord(char) for term in terms for char in term} | {ord(STEM_WILDCARD)}
        )
        # Symbol 0 represents any character outside the lexicon's alphabet.
        self._symbol_of = np.zeros(alphabet[-1] + 2, np.int32)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._tolerance = [
            (
                0
                if STEM_WILDCARD in term
                else min(max_edits, len(term) // _LETTERS_PER_EDIT)
            )
            for term in terms
        ]
        self._children, self._slack, self._term_at = (
            [{}],
            [max(self._tolerance, default=0)],
            {},
        )
        for term_id, term in enumerate(terms):
            self._insert(
                term_id, self._symbol_of[[ord(char) for char in term]].tolist()
            )
        self._stem_ends = {
            node
            for node, term_id in self._term_at.items()
            if terms[term_id].endswith(STEM_WILDCARD)
        }
        self._states = []
        self._numbers = {}
        self._outcomes = []
        self._table = np.full((2, len(alphabet) + 1), _UNSEEN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _insert(self, term_id: int, symbols: list[int]) -> None:
        node = 0
        for symbol in symbols:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._slack.append(0)
            self._slack[node] = max(self._slack[node], self._tolerance[term_id])
        self._term_at.setdefault(node, term_id)

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for the epsilon closure (skipped term characters) of the (node, edits) pairs."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._slack[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + (child not in self._stem_ends))
                    for child in self._children[node].values()
                ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            ]
            self._outcomes.append(
                min(
                    (c for c in candidates if c[0] <= self._tolerance[c[1]]),
                    default=(0, -1),
                )
            )
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNSEEN)]
                )
        return self._numbers[state]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, symbols] == _UNSEEN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            frontier = [
                (node, edits + (node not in self._stem_ends))
                for node, edits in self._states[state]
            ]
            for node, edits in self._states[state]:
                frontier += [
                    (child, edits + (label != symbol))
                    for label, child in self._children[node].items()
                ]
            next_state = self._state_of(frontier)
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def match(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matched word indices, their closest term indices and edit distances. Ties go to the first term."""
        final_states = np.full(len(words.starts), _DEAD, np.int32)
        active = np.arange(len(final_states))
        cursor = words.starts
        states = np.full(len(final_states), _START, np.int32)
        while len(active):
            states = self._advance(
                states, self._symbol_of.take(words.points[cursor], mode="clip")
            )
            final_states[active] = states
            remaining = np.flatnonzero(
                (states != _DEAD) & (cursor + 1 < words.ends[active])
            )
            active = active[remaining]
            cursor = cursor[remaining] + 1
            states = states[remaining]
        edits, term_ids = np.array(self._outcomes).T
        matched = np.flatnonzero(term_ids[final_states] >= 0)
        return matched, term_ids[final_states[matched]], edits[final_states[matched]]
