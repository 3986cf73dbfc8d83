"""Fuzzy matching of lexicon terms in text, including misspelled and obfuscated forms.

The Levenshtein automaton is intersected with the lexicon trie: a state is the set of trie nodes reachable from the
input so far, each with its minimum edit distance. States are built lazily and cached in a transition table, so all
words in a batch advance in one vectorized step. Most reach the dead state within three letters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from foldwright.llm.words import find_true_runs

# Digits, special characters and Cyrillic letters used as substitutes for Latin letters.
_HOMOGLYPH_TABLE = str.maketrans("013457@$!", "oieastasi") | str.maketrans(
    "аеіорсух", "aeiopcyx"
)
# An asterisk can mask any letter and counts as an edit. Soft hyphens and zero-width characters do the same.
_OBFUSCATION_CHARACTERS = "@$!*\u00ad\u200b\u200c\u200d\u2060"
_UNICODE_PLANE_SIZE = 1 << 16
_MAX_STATES = 100_000
_OTHER_LETTER = 1
_DEAD, _INITIAL, _UNKNOWN = 0, 1, -1
_NOTHING, _ANYTHING = 0, -1


class Term(NamedTuple):
    """A lexicon entry with weights for exact and variant matches. A ``stem`` matches its variants by prefix."""

    text: str
    weight: float = 1.0
    variant_weight: float = 0.8
    stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum insertions, deletions, substitutions and adjacent transpositions. The first letter must match."""
        return 0 if self.stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2


class ResolvedTerm(NamedTuple):
    """The term a word resolves to: an exact match if there is one, otherwise the highest-weighted candidate."""

    exact: bool
    weight: float
    term: str


class Match(NamedTuple):
    """A matched word's span, as code point offsets, and its resolved term."""

    start: int
    end: int
    reading: ResolvedTerm


@dataclass(eq=False)
class _TrieNode:
    children: dict[int, _TrieNode] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)
    max_edits: int = 0


# Entries are (trie node, edit count, pending input). The pending input is _NOTHING (no constraint), the symbol that
# completes a transposition, or _ANYTHING (any suffix of a stem).
_State = frozenset[tuple[_TrieNode, int, int]]


def _fold(character: str) -> str:
    normalized = unicodedata.normalize("NFKC", character)
    return (
        (normalized if len(normalized) == 1 else character)
        .lower()[0]
        .translate(_HOMOGLYPH_TABLE)
    )


class Lexicon:
    """Terms and a character-to-symbol lookup table: 0 for word separators, negative for obfuscation characters."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms = tuple(terms)
        letters = sorted(
            {_fold(character) for term in terms for character in term.text}
        )
        self.alphabet = {
            letter: symbol for symbol, letter in enumerate(letters, _OTHER_LETTER + 1)
        }
        self.symbols = np.zeros(_UNICODE_PLANE_SIZE, np.int32)
        for character in map(chr, range(_UNICODE_PLANE_SIZE)):
            if (
                character in _OBFUSCATION_CHARACTERS
                or unicodedata.category(character)[0] in "LMN"
            ):
                symbol = self.alphabet.get(_fold(character), _OTHER_LETTER)
                self.symbols[ord(character)] = (
                    -symbol if character in _OBFUSCATION_CHARACTERS else symbol
                )


class LexiconAutomaton:
    """A lazily built automaton that matches lexicon terms. Each task uses its own instance."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon, self._root = lexicon, _TrieNode()
        for term in lexicon.terms:
            node = self._root
            for character in term.text:
                node = node.children.setdefault(
                    lexicon.alphabet[_fold(character)], _TrieNode()
                )
                node.max_edits = max(node.max_edits, term.max_edits)
            node.terms.append(term)
        self._forget_states()

    def _forget_states(self) -> None:
        self._states: list[_State] = [
            frozenset(),
            frozenset({(self._root, 0, _NOTHING)}),
        ]
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._readings: dict[int, ResolvedTerm] = {}
        self._table = np.full(
            (1024, len(self._lexicon.alphabet) + 2), _UNKNOWN, np.int32
        )

    def _step(self, state: _State, symbol: int) -> _State:
        min_edits: dict[_TrieNode, int] = {}
        pending_entries = set()

        def visit(node: _TrieNode, edits: int) -> None:
            if edits < min_edits.get(node, node.max_edits + 1):
                min_edits[node] = edits
                for child in node.children.values() if edits < node.max_edits else ():
                    visit(child, edits + 1)

        for node, edits, pending in state:
            if pending == _ANYTHING or (
                not edits and any(term.stem for term in node.terms)
            ):
                pending_entries.add((node, 0, _ANYTHING))
            if pending == symbol:
                visit(node, edits)
            if pending != _NOTHING:
                continue
            if symbol in node.children:
                visit(node.children[symbol], edits)
            if edits < node.max_edits:
                visit(node, edits + 1)
                for child_symbol, child in node.children.items():
                    visit(child, edits + 1)
                    if symbol in child.children:
                        pending_entries.add(
                            (child.children[symbol], edits + 1, child_symbol)
                        )
        return frozenset(
            pending_entries
            | {(node, edits, _NOTHING) for node, edits in min_edits.items()}
        )

    def _number(self, state: _State) -> int:
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                ResolvedTerm(
                    not (edits or pending),
                    term.variant_weight if edits or pending else term.weight,
                    term.text,
                )
                for node, edits, pending in state
                for term in node.terms
                if edits <= term.max_edits
                and (pending == _NOTHING or (pending == _ANYTHING and term.stem))
            ]
            if candidates:
                self._readings[state_id] = max(candidates)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]

    def _run(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[Match]:
        final_states = np.full(len(starts), _DEAD)
        word_idx = np.arange(len(starts))
        states = np.full(len(starts), _INITIAL)
        positions = starts
        num_symbols = self._table.shape[1]
        while len(word_idx):
            transitions = states * num_symbols + symbols[positions]
            for transition in np.unique(
                transitions[self._table.take(transitions) == _UNKNOWN]
            ).tolist():
                next_state = self._number(
                    self._step(
                        self._states[transition // num_symbols],
                        transition % num_symbols,
                    )
                )
                self._table.flat[transition] = next_state
            states = self._table.take(transitions).astype(np.int64)
            positions = positions + 1
            at_end = positions == ends[word_idx]
            final_states[word_idx[at_end]] = states[at_end]
            active = np.flatnonzero(~at_end & (states != _DEAD))
            word_idx = word_idx[active]
            states = states[active]
            positions = positions[active]
        matched = np.flatnonzero(np.isin(final_states, list(self._readings)))
        resolved_terms = map(self._readings.get, final_states[matched].tolist())
        return list(
            map(Match, starts[matched].tolist(), ends[matched].tolist(), resolved_terms)
        )

    def scan(self, text: str) -> tuple[list[Match], np.ndarray]:
        """Return non-overlapping matches sorted by start offset, and the start offsets of all words.

        Words are runs of letters and digits. A word with an embedded obfuscation character or a leading dollar sign
        is scanned twice: with that character as a separator and as a letter. Purely numeric words never match.
        """
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        code_points = np.frombuffer((text + " ").encode("utf-32-le"), np.uint32)
        symbols = self._lexicon.symbols.take(code_points, mode="clip")
        in_word = symbols > 0
        word_starts, word_ends = find_true_runs(in_word)
        matches = self._run(symbols, word_starts, word_ends)

        specials = np.flatnonzero(symbols < 0)
        specials = specials[
            in_word[specials + 1]
            & (in_word[specials - 1] | (code_points[specials] == ord("$")))
        ]
        symbols[specials], in_word[specials] = -symbols[specials], True
        starts, ends = find_true_runs(in_word)
        obfuscated = np.unique(np.searchsorted(starts, specials, "right") - 1)
        matches += self._run(symbols, starts[obfuscated], ends[obfuscated])

        result: list[Match] = []
        for match in sorted(matches):
            if (not result or result[-1].end <= match.start) and any(
                map(str.isalpha, text[match.start : match.end])
            ):
                result.append(match)
        return result, word_starts
