"""Detect license texts and notices using templates compiled into a single word-level automaton.

Text is split into words on ASCII punctuation and whitespace, and A-Z is lowercased. All words of a template must appear
in the text consecutively and in order, except in these regions:

- ``<<beginOptional>> ... <<endOptional>>`` is optional and can be nested;
- ``<<var;match="one wording|another">>`` matches one of the given alternatives;
- ``<<var;words="5">>`` matches up to that many arbitrary words. A wildcard such as ``<<var;match=".+">>`` matches up to
  ``WILDCARD_WORDS`` words.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statlake.llm.batches import map_text_batches, split_words
from statlake.llm.expressions import PUNCTUATION
from statlake.llm.license_templates import KEY_PHRASES, TEMPLATES

# The out-of-vocabulary symbol, and the labels for wildcard and epsilon transitions.
OTHER_WORD, ANY_WORD, NO_WORD = 0, -1, -2
START = 0
WILDCARD_WORDS = 20


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = KEY_PHRASES + TEMPLATES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan the full ``text`` for licenses and return the ``keep`` columns, ``n_words``, ``matches`` and ``coverage``.

    Each match has a template ``label`` and zero-based word offsets ``start`` and ``stop`` (exclusive). Only the longest
    match per label and start is reported, and matches contained in an earlier match with the same label are dropped.
    ``coverage`` is the fraction of words matched, or 0 if there are no words. Null text is treated as empty. Returns
    one row per input row, including duplicates.
    """
    automaton = TemplateAutomaton(templates)

    def scan_batch(texts: pa.Array) -> list:
        words = split_words(texts, PUNCTUATION)
        symbols = automaton.symbols_of(words.vocabulary)[words.indices]
        word_counts = np.diff(words.bounds)
        matches = [[] for _ in word_counts]
        covered = np.zeros(len(symbols) + 1, bool)
        last_stop_by_label = {}
        starts = automaton.possible_starts(symbols)
        for start, row in zip(
            starts.tolist(), np.searchsorted(words.bounds, starts, "right") - 1
        ):
            doc_start, doc_stop = words.bounds[row : row + 2]
            for label, length in automaton.longest_matches(symbols[start:doc_stop]):
                if start + length > last_stop_by_label.get(label, 0):
                    last_stop_by_label[label] = start + length
                    matches[row].append(
                        (label, start - doc_start, start - doc_start + length)
                    )
                    covered[start + 1 : start + 1 + length] = True
        return [
            word_counts,
            matches,
            np.diff(np.cumsum(covered)[words.bounds]) / np.maximum(word_counts, 1),
        ]

    schema = "n_words long, matches array<struct<label: string, start: long, stop: long>>, coverage double"
    return map_text_batches(documents, "text", keep, schema, scan_batch)


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that matches any of the given ``(label, template)`` pairs."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self._symbols: dict[bytes, int] = {b"": OTHER_WORD}
        self._edges: list[dict[int, list[int]]] = [defaultdict(list)]
        self._labels = {self._compile(template): label for label, template in templates}
        self._start = self._closure([START])
        if self._accepted(self._start):
            raise ValueError(
                f"no word is mandatory in a template of {self._accepted(self._start)}"
            )
        self._openings = np.zeros((len(self._symbols),) * 2, bool)
        for first, row in enumerate(self._openings):
            if states := self._step(self._start, first):
                row[:] = [
                    bool(self._accepted(states) or self._step(states, second))
                    for second in range(len(row))
                ]

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, pa.array(list(self._symbols)))
            .fill_null(OTHER_WORD)
            .to_numpy()
        )

    def possible_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return candidate start offsets, using a vectorized lookup of the first two symbols at each offset."""
        return np.flatnonzero(self._openings[symbols, np.roll(symbols, -1)])

    def longest_matches(self, symbols: Iterable[int]) -> list[tuple[str, int]]:
        """Return each label that matches a prefix of ``symbols``, with the length of its longest match in words."""
        states, lengths = self._start, {}
        for length, symbol in enumerate(symbols, 1):
            if not (states := self._step(states, symbol)):
                break
            lengths |= dict.fromkeys(self._accepted(states), length)
        return sorted(lengths.items())

    def _accepted(self, states: Iterable[int]) -> list[str]:
        return [self._labels[state] for state in states if state in self._labels]

    def _step(self, states: Iterable[int], symbol: int) -> set[int]:
        return self._closure(
            [*self._targets(states, symbol), *self._targets(states, ANY_WORD)]
        )

    def _targets(self, states: Iterable[int], symbol: int) -> Iterator[int]:
        return (
            target for state in states for target in self._edges[state].get(symbol, ())
        )

    def _closure(self, states: Iterable[int]) -> set[int]:
        visited, frontier = set(), set(states)
        while frontier:
            visited |= frontier
            frontier = set(self._targets(frontier, NO_WORD)) - visited
        return visited

    def _compile(self, template: str) -> int:
        """Add a template to the automaton and return its accepting state."""
        state, optional_starts = self._extend([START], NO_WORD), []
        for part in re.split(r"(<<.*?>>)", template):
            if part == "<<beginOptional>>":
                optional_starts.append(state)
            elif part == "<<endOptional>>" and optional_starts:
                state = self._extend([state, optional_starts.pop()], NO_WORD)
            elif alternatives := re.fullmatch(
                r'<<var;.*?\bmatch="([^"\\(\[{?*+]*)".*>>', part
            ):
                state = self._extend(
                    [
                        self._spell(state, phrase)
                        for phrase in alternatives[1].split("|")
                    ],
                    NO_WORD,
                )
            elif wildcard := re.fullmatch(
                r'<<var;.*?\b(?:words="([0-9]+)"|match="\.[+*{][0-9,}]*").*>>', part
            ):
                chain = [state]
                for _ in range(int(wildcard[1] or WILDCARD_WORDS)):
                    chain.append(self._extend(chain[-1:], ANY_WORD))
                state = self._extend(chain, NO_WORD)
            elif part.startswith("<<"):
                raise ValueError(f"unexpected markup in a template: {part}")
            else:
                state = self._spell(state, part)
        if optional_starts:
            raise ValueError("an optional region of a template is never ended")
        return state

    def _spell(self, state: int, phrase: str) -> int:
        for word in re.findall(f"[^{PUNCTUATION}]+".encode(), phrase.encode().lower()):
            state = self._extend(
                [state], self._symbols.setdefault(word, len(self._symbols))
            )
        return state

    def _extend(self, sources: Iterable[int], symbol: int) -> int:
        """Add and return a new state, with a transition on ``symbol`` from each source state."""
        for source in sources:
            self._edges[source][symbol].append(len(self._edges))
        self._edges.append(defaultdict(list))
        return len(self._edges) - 1
