"""Fuzzy-match words against a lexicon by intersecting a Levenshtein automaton with the lexicon's trie.

Each state holds the minimum edit distance to every trie node still reachable from the input read so far. As in Schulz
and Mihov, "Fast String Correction with Levenshtein Automata" (2002), a branch is pruned as soon as it needs more edits
than any term below it allows. Transitions are computed lazily and cached, so with a warm cache a lookup costs one step
per character, regardless of lexicon size.
"""

from array import array
from collections.abc import Mapping
from itertools import chain

_MAX_TRANSITIONS = 200_000


class FuzzyLexicon:
    """A lexicon in which each term has its own maximum edit distance (insertions, deletions and substitutions)."""

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed = dict(allowed_edits)
        self._terms = {}
        self._children = [{}]
        self._reach = [max(allowed_edits.values(), default=0)]
        for term, edits in allowed_edits.items():
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._reach.append(0)
                self._reach[node] = max(self._reach[node], edits)
            self._terms[node] = term
        self._start = self._state([(0, 0)])
        self._transitions = {}

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(distance, term)`` for the closest term within its edit limit, or None. Ties use sort order."""
        state = self._start
        for char in word:
            if (next_state := self._transitions.get((state, char))) is None:
                if len(self._transitions) >= _MAX_TRANSITIONS:
                    self._transitions.clear()
                next_state = self._transitions[state, char] = self._step(state, char)
            if not (state := next_state):
                return None
        candidates = (
            (edits, self._terms[node])
            for node, edits in _unpack_positions(state)
            if node in self._terms
        )
        return min(
            (
                (edits, term)
                for edits, term in candidates
                if edits <= self._allowed[term]
            ),
            default=None,
        )

    def _step(self, state: bytes, char: str) -> bytes:
        positions = []
        for node, edits in _unpack_positions(state):
            if char in self._children[node]:
                positions.append((self._children[node][char], edits))
            if edits < self._reach[node]:
                positions += [
                    (target, edits + 1)
                    for target in (node, *self._children[node].values())
                ]
        return self._state(positions)

    def _state(self, positions: list[tuple[int, int]]) -> bytes:
        """Pack ``positions``, and those reachable from them by skipping characters of a term, into a state."""
        min_edits = {}
        while positions:
            node, edits = positions.pop()
            if edits < min_edits.get(node, self._reach[node] + 1):
                min_edits[node] = edits
                if edits < self._reach[node]:
                    positions += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return array("I", chain.from_iterable(sorted(min_edits.items()))).tobytes()


def _unpack_positions(state: bytes) -> zip:
    values = memoryview(state).cast("I")
    return zip(values[::2], values[1::2], strict=True)
