"""Fuzzy matching of words against a lexicon within a bounded edit distance.

A Levenshtein automaton is run against a trie to match all terms at once. Each state is the set of
trie nodes reachable from the input so far, paired with their minimum edit counts. States and
transitions are computed lazily and cached in a transition table, so an entire vocabulary is
processed with one vectorized NumPy step per character position.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from marketlens.llm.texts import to_code_points

NO_TERM = -1
_UNSEEN, _DEAD, _START = -1, 0, 1
_OTHER_LETTER = 0

State = frozenset[tuple[int, int]]


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconMatcher:
    """Fuzzy matcher that intersects Levenshtein automata with a trie of lexicon terms."""

    def __init__(self, terms: Sequence[str]):
        alphabet = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted(set("".join(terms))), 1)
        }
        self._letters = np.full(max(map(ord, alphabet), default=0) + 2, _OTHER_LETTER)
        self._letters[list(map(ord, alphabet))] = list(alphabet.values())
        self._children: list[dict[int, int]] = [{}]
        # The maximum edit distance of any term in each node's subtree, and the terms keyed by terminal node.
        self._budgets = [2]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(
                [alphabet[letter] for letter in term], term_id, max_edit_distance(term)
            )
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._matches: list[tuple[int, int]] = []
        self._moves = np.full((64, len(alphabet) + 1), _UNSEEN, np.int32)
        self._number({})
        self._number(self._with_deletions({0: 0}))

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of each word's closest term. Ties go to the earliest term."""
        code_points, offsets = to_code_points(words)
        letters = self._letters.take(code_points, mode="clip")
        states = np.full(len(words), _START)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(positions < offsets[1:])
        while len(active):
            states[active] = next_states = self._move(
                states[active], letters[positions[active]]
            )
            positions[active] += 1
            active = active[
                (next_states != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        distances, term_ids = np.array(self._matches)[states].T
        return term_ids, distances

    def _insert(self, letters: list[int], term_id: int, max_edits: int) -> None:
        node = 0
        for letter in letters:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
                self._budgets.append(max_edits)
            node = self._children[node][letter]
            self._budgets[node] = max(self._budgets[node], max_edits)
        self._ends.setdefault(node, (term_id, max_edits))

    def _move(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        is_uncached = self._moves[states, letters] == _UNSEEN
        for state, letter in set(
            zip(states[is_uncached].tolist(), letters[is_uncached].tolist())
        ):
            next_state = self._number(self._read(self._states[state], letter))
            self._moves[state, letter] = next_state
        return self._moves[states, letters]

    def _read(self, state: State, letter: int) -> dict[int, int]:
        """Compute the next state by consuming ``letter`` as a match, insertion or substitution."""
        edits_by_node: dict[int, int] = {}
        for node, edits in state:
            children = self._children[node]
            if letter in children:
                self._reach(edits_by_node, children[letter], edits)
            if edits < self._budgets[node]:
                for target in (node, *children.values()):
                    self._reach(edits_by_node, target, edits + 1)
        return self._with_deletions(edits_by_node)

    def _with_deletions(self, edits_by_node: dict[int, int]) -> dict[int, int]:
        """Add the nodes reachable by deleting letters from a term."""
        stack = list(edits_by_node)
        while stack:
            node = stack.pop()
            if (edits := edits_by_node[node] + 1) <= self._budgets[node]:
                stack += [
                    child
                    for child in self._children[node].values()
                    if self._reach(edits_by_node, child, edits)
                ]
        return edits_by_node

    def _reach(self, edits_by_node: dict[int, int], node: int, edits: int) -> bool:
        improved = edits < edits_by_node.get(node, self._budgets[node] + 1)
        if improved:
            edits_by_node[node] = edits
        return improved

    def _number(self, edits_by_node: dict[int, int]) -> int:
        state = frozenset(edits_by_node.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = (
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            )
            matches = (
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            )
            self._matches.append(min(matches, default=(0, NO_TERM)))
            if len(self._states) > len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNSEEN)]
                )
        return self._numbers[state]
