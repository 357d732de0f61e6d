"""Fuzzy lexicon lookup using Levenshtein automata intersected with the lexicon's trie."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for `term`. Short terms are too similar to ordinary words to fuzzy match."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    # Maximum edit distance allowed by any term in this node's subtree.
    budget: int = 0


@dataclass
class _DfaState:
    # Minimum edit distance to each trie node reachable from the input consumed so far.
    edits: dict[_TrieNode, int]
    match: tuple[int, str] | None
    moves: dict[str, _DfaState] = field(default_factory=dict)


class LexiconAutomaton:
    """Finds the closest term that has the same first character as a word and is within the term's `allowed_edits`.

    The DFA is built lazily as words are looked up, so a lookup costs one transition per character regardless of
    lexicon size. Most words are rejected after two or three characters.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, allowed_edits(term))
            node.term = term
        self._states: dict[frozenset, _DfaState] = {}
        self._start = self._state({self._root: 0})

    def match(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest match, or None. Ties are broken by code point order."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._add_move(state, char)
            if not state.edits:
                return None
        return state.match

    def _add_move(self, state: _DfaState, char: str) -> _DfaState:
        next_edits: dict[_TrieNode, int] = {}

        def relax(node: _TrieNode, edits: int) -> None:
            if edits < next_edits.get(node, node.budget + 1):
                next_edits[node] = edits
                for child in node.children.values():
                    relax(child, edits + 1)

        for node, edits in state.edits.items():
            if char in node.children:
                relax(node.children[char], edits)
            if edits < node.budget:
                # An insertion stays on this node and a substitution advances to a child. Both cost one edit.
                for target in (node, *node.children.values()):
                    relax(target, edits + 1)
        state.moves[char] = self._state(next_edits)
        return state.moves[char]

    def _state(self, edits: dict[_TrieNode, int]) -> _DfaState:
        key = frozenset(edits.items())
        if key not in self._states:
            matches = [
                (dist, node.term)
                for node, dist in key
                if node.term and dist <= allowed_edits(node.term)
            ]
            self._states[key] = _DfaState(edits, min(matches, default=None))
        return self._states[key]
