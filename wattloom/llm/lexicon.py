"""Fuzzy matching of words against a term list by edit distance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

STEM_MARK = "*"
NO_MATCH = (-1, 0)

_ANY_LETTER = ""


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms and stems allow no edits, to avoid false positives."""
    return 0 if term.endswith(STEM_MARK) or len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Fuzzy matcher that intersects a Levenshtein automaton with a trie of terms.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance. States and
    transitions are built lazily and cached, so matching costs one lookup per character and exits early once no term can
    match. The cache size is bounded by the terms, regardless of the input words.

    A term ending in `*` is a stem and matches longer words with that prefix. Words in `exceptions` never match.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()):
        self.terms = list(terms)
        self._exceptions = set(exceptions)
        self._letters = set("".join(terms))
        self._children: list[dict[str, int]] = [{}]
        self._edits_below = [0]
        self._term_at: dict[int, int] = {}
        for index, term in enumerate(terms):
            self._term_at.setdefault(self._insert(term), index)
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[tuple[int, int]] = []
        self._dead, self._start = self._state([]), self._state([(0, 0)])

    def match(self, word: str) -> tuple[int, int]:
        """Return the index and edit distance of the closest term within its edit limit, or `NO_MATCH`.

        Ties are broken in favour of the earlier term.
        """
        state = self._start
        for char in word:
            next_state = self._moves[state].get(char)
            state = self._move(state, char) if next_state is None else next_state
            if state == self._dead:
                return NO_MATCH
        return NO_MATCH if word in self._exceptions else self._matches[state]

    def _insert(self, term: str) -> int:
        is_stem, path = term.endswith(STEM_MARK), [0]
        for char in [*term[:-1], _ANY_LETTER] if is_stem else term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append(
                    {_ANY_LETTER: path[-1]} if char == _ANY_LETTER else {}
                )
                self._edits_below.append(0)
        for node in path:
            self._edits_below[node] = max(
                self._edits_below[node], max_edit_distance(term)
            )
        return path[-1]

    def _move(self, state: int, char: str) -> int:
        """Return the next state, consuming `char` as an insertion or as a match or substitution on each trie edge."""
        char = char if char in self._letters else _ANY_LETTER
        if char not in self._moves[state]:
            candidates = [(node, edits + 1) for node, edits in self._states[state]]
            for node, edits in self._states[state]:
                edges = self._children[node].items()
                candidates += [
                    (child, edits + (label not in (char, _ANY_LETTER)))
                    for label, child in edges
                ]
            self._moves[state][char] = self._state(candidates)
        return self._moves[state][char]

    def _state(self, candidates: list[tuple[int, int]]) -> int:
        """Return the state ID for these (node, edits) pairs and all nodes reachable from them by deletions."""
        min_edits: dict[int, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits <= self._edits_below[node] and edits < min_edits.get(
                node, edits + 1
            ):
                min_edits[node] = edits
                candidates += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            terminals = sorted(
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            )
            matches = (
                (index, edits)
                for edits, index in terminals
                if edits <= max_edit_distance(self.terms[index])
            )
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._matches.append(next(matches, NO_MATCH))
        return self._numbers[state]
