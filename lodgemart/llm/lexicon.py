"""Fuzzy matching of words against a lexicon.

The terms form a trie, which is intersected with a Levenshtein automaton (Schulz and Mihov, "Fast
String Correction with Levenshtein Automata", 2002). A product state is the set of trie nodes
reachable from the current prefix, each with its minimum edit distance. State ids are assigned
lazily, so all words in a batch advance together through transition table lookups.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from lodgemart.llm.batches import runs

# A term ending in this wildcard is a stem: it matches as a prefix, within its allowed edits.
STEM_WILDCARD = "*"
# Characters used to mask letters. They are part of a word only when between two letters.
MASK_CHARS = "*$@!#"
# Code points outside the Basic Multilingual Plane are never treated as letters.
BMP_SIZE = 0x10000

# Symbol 0 is a word separator. The letters of the terms get the ids after these two.
_SIGN, _OTHER_LETTER = 1, 2
_DEAD, _START = 0, 1


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance. Short terms and stems get 0 to avoid false positives."""
    if term.endswith(STEM_WILDCARD):
        return 0 if len(term.removesuffix(STEM_WILDCARD)) < 6 else 1
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(eq=False)
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int | None = None
    # The maximum edit distance allowed by any term in this subtree.
    slack: int = 0
    # The wildcard node that consumes any suffix if a stem ends here.
    beyond: "_Node | None" = field(default=None, repr=False)


# A trie node and the symbol required next to complete a transposition, or 0 if none is pending.
_TrieState = tuple[_Node, int]


class Lexicon:
    """Finds words within ``max_edit_distance`` of a term, ignoring case.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms = sorted({term.lower() for term in terms})
        letters = sorted(
            {letter for term in self.terms for letter in term if letter.isalnum()}
        )
        symbol_ids = {
            letter: symbol for symbol, letter in enumerate(letters, _OTHER_LETTER + 1)
        }
        self._symbols = np.zeros(BMP_SIZE, np.uint16)
        for letter in filter(str.isalnum, map(chr, range(BMP_SIZE))):
            self._symbols[ord(letter)] = symbol_ids.get(letter.lower(), _OTHER_LETTER)
        self._symbols[list(map(ord, MASK_CHARS))] = _SIGN
        self._width = _OTHER_LETTER + 1 + len(letters)

        self._states: list[dict[_TrieState, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._accepted: list[tuple[int, int]] = []
        self._table = np.full((2, self._width), -1, np.int32)
        self._number([])
        self._number([((self._trie(), 0), 0)])

    def find(self, code_points: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the starts, ends, edit distances and term indices of the matching words."""
        symbols = self._symbols.take(code_points, mode="clip")
        in_word = symbols > _SIGN
        in_word[1:-1] |= (symbols[1:-1] == _SIGN) & in_word[:-2] & in_word[2:]
        starts, ends = runs(in_word)

        final_states = np.full(len(starts), _DEAD)
        words = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(words):
            states = self._advance(states, symbols[positions])
            positions = positions + 1
            final_states[words] = states
            active = np.flatnonzero((states != _DEAD) & (positions < ends[words]))
            words = words[active]
            positions = positions[active]
            states = states[active]

        candidates = np.flatnonzero(final_states != _DEAD)
        edits, terms = np.array(self._accepted)[final_states[candidates]].T
        return tuple(
            values[terms >= 0]
            for values in (starts[candidates], ends[candidates], edits, terms)
        )

    def _trie(self) -> _Node:
        root = _Node()
        for term_index, term in enumerate(self.terms):
            if (
                not term.removesuffix(STEM_WILDCARD).isalnum()
                or ord(max(term)) >= BMP_SIZE
            ):
                raise ValueError(f"{term!r} is not a single word or stem")
            path = [root]
            for letter in term.removesuffix(STEM_WILDCARD):
                path.append(
                    path[-1].children.setdefault(
                        int(self._symbols[ord(letter)]), _Node()
                    )
                )
            if term.endswith(STEM_WILDCARD):
                path.append(_Node())
                path[-2].beyond = path[-1].beyond = path[-1]
            path[-1].term = term_index
            for node in path:
                node.slack = max(node.slack, max_edit_distance(term))
        return root

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        cells = states * self._width + symbols
        next_states = self._table.take(cells)
        uncached = np.flatnonzero(next_states < 0)
        for cell in np.unique(cells[uncached]).tolist():
            state, symbol = divmod(cell, self._width)
            next_state = self._number(list(self._moves(self._states[state], symbol)))
            self._table[state, symbol] = next_state
        next_states[uncached] = self._table.take(cells[uncached])
        return next_states

    def _moves(
        self, state: dict[_TrieState, int], symbol: int
    ) -> Iterator[tuple[_TrieState, int]]:
        for (node, pending), edits in state.items():
            if pending:
                if symbol == pending:
                    yield (node, 0), edits
                continue
            if node.beyond:
                yield (node.beyond, 0), edits
            yield (node, 0), edits + 1
            for letter, child in node.children.items():
                yield (child, 0), edits + (letter != symbol)
                if symbol in child.children:
                    yield (child.children[symbol], letter), edits + 1

    def _number(self, transitions: list[tuple[_TrieState, int]]) -> int:
        """Get or create the state id for the epsilon closure (deletions) of these transitions."""
        state = {}
        while transitions:
            (node, pending), edits = transitions.pop()
            if edits < state.get((node, pending), node.slack + 1):
                state[node, pending] = edits
                if not pending:
                    transitions += [
                        ((child, 0), edits + 1) for child in node.children.values()
                    ]
        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._accepted.append(min(self._matches(state), default=(0, -1)))
            if state_id == len(self._table):
                self._table = np.vstack([self._table, np.full_like(self._table, -1)])
        return state_id

    def _matches(self, state: dict[_TrieState, int]) -> Iterator[tuple[int, int]]:
        for (node, pending), edits in state.items():
            if (
                not pending
                and node.term is not None
                and edits <= max_edit_distance(self.terms[node.term])
            ):
                yield edits, node.term
