"""Fuzzy matching of words against a lexicon by Levenshtein distance."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

MAX_CACHED_STATES = 200_000


class Match(NamedTuple):
    """A matched term and its Levenshtein distance from the input word."""

    edits: int
    term: str


class _State:
    """A DFA state: the trie nodes reachable from the input so far, each with its minimum edit distance."""

    def __init__(self, distances: dict[int, int], match: Match | None):
        self.reached = distances
        self.match = match
        self.moves: dict[str, _State] = {}


class FuzzyLexicon:
    """A Levenshtein automaton intersected with a trie of terms, each with its own maximum edit distance.

    The product automaton is determinized lazily. Once its transitions are cached, matching costs one lookup per
    character regardless of lexicon size, and most words reach the dead state within a few characters.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed = allowed_edits
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any term in each node's subtree.
        self._budgets = [max(allowed_edits.values(), default=0)]
        self._terms = {
            self._insert(term, max_edits): term
            for term, max_edits in allowed_edits.items()
        }
        self._forget()

    def nearest(self, word: str) -> Match | None:
        """Return the closest term within its allowed edit distance, or None. Ties are broken alphabetically."""
        if len(self._states) > MAX_CACHED_STATES:
            self._forget()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                return None
        return state.match

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for char in term:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], max_edits)
        return node

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(0, 0)])

    def _move(self, state: _State, char: str) -> _State:
        candidates = []
        for node, edits in state.reached.items():
            if edits < self._budgets[node]:
                candidates.append((node, edits + 1))
                candidates += [
                    (child, edits + (label != char))
                    for label, child in self._children[node].items()
                ]
            elif char in self._children[node]:
                candidates.append((self._children[node][char], edits))
        state.moves[char] = self._state(candidates)
        return state.moves[char]

    def _state(self, candidates: list[tuple[int, int]]) -> _State:
        """Get or create the state for the epsilon closure of these (node, edits) pairs under skipped term characters."""
        distances: dict[int, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < distances.get(node, self._budgets[node] + 1):
                distances[node] = edits
                if edits < self._budgets[node]:
                    candidates += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        key = frozenset(distances.items())
        if key not in self._states:
            matches = [
                Match(edits, self._terms[node])
                for node, edits in distances.items()
                if node in self._terms
            ]
            best_match = min(
                (
                    match
                    for match in matches
                    if match.edits <= self._allowed[match.term]
                ),
                default=None,
            )
            self._states[key] = _State(distances, best_match)
        return self._states[key]
