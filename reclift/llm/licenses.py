"""Licences found by their wording: template markup compiled to a token automaton.

All templates become one automaton over words. Optional regions are ways around
their words, and replaceable regions accept a range of any words, or one of
several wordings. A licence is found where the automaton, started at a word,
reaches the end of its template, so all mandatory wording is there, in order and
unchanged. States are sets of template positions, made when a text first needs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm import license_templates
from reclift.llm.tables import slices

#: Letters and digits in lower case, all other ASCII characters as spaces; bytes of other characters as they are.
_FOLDED = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
#: Bytes of a text whose words are looked up at once.
_AT_ONCE = 1 << 22
_TAG = re.compile(r"<<(.*?)>>", re.S)
_RANGE = re.compile(r"\.\{(\d+),(\d+)\}")
_WORDINGS = re.compile(r"[\w\s]+(\|[\w\s]+)*")
#: Sets of positions remembered before they are made anew.
_REMEMBERED = 50_000

MATCHES = "array<struct<label string, granted boolean, first_word long, last_word long>>"


@dataclass(frozen=True)
class Template:
    """A licence's ``label`` and wording; ``granted`` if the wording puts a text under the licence."""
    label: str
    markup: str
    granted: bool = True


def default_templates() -> list[Template]:
    """Names of licences, notices and whole licence texts."""
    return ([Template(label, phrase, False) for phrase, label in license_templates.NAMES.items()]
            + [Template(label, markup) for label, markup in license_templates.notices()])


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of UTF-8 text: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_FOLDED).split()


class LicenseAutomaton:
    """Finds every place of a text where the wording of a template stands."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.known: dict[bytes, int] = {}
        self._moves: list[dict[int, set[int]]] = []     # by position: word -> next positions
        self._any: list[set[int]] = []                  # next positions whatever the word
        self._free: list[set[int]] = []                 # positions reached without a word
        self._ends: dict[int, int] = {}                 # position -> number of the template that ends there
        start = self._position()
        for number, template in enumerate(templates):
            first = self._position()
            end = self._compile(template.markup, first)
            if end in self._reached({first}):
                raise ValueError(f"the template of {template.label} has no mandatory words")
            self._free[start].add(first)
            self._ends[end] = number
        self._start = self._reached({start})
        if any(self._any[p] for p in self._start):
            raise ValueError("a template must not begin with a region for any words")
        self.begins = np.zeros(len(self.known) + 1, bool)
        self.begins[[word for p in self._start for word in self._moves[p]]] = True
        self._forget()

    def _position(self) -> int:
        self._moves.append({}), self._any.append(set()), self._free.append(set())
        return len(self._moves) - 1

    def _words(self, text: str, at: int) -> int:
        for word in words_of(text.encode()):
            after = self._position()
            self._moves[at].setdefault(self.known.setdefault(word, len(self.known) + 1), set()).add(after)
            at = after
        return at

    def _compile(self, markup: str, at: int) -> int:
        """Add a template from position ``at`` on; returns the position at its end."""
        opened = []
        for i, part in enumerate(_TAG.split(markup)):
            if i % 2 == 0:
                at = self._words(part, at)
            elif part == "beginOptional":
                opened.append(at)
                inside = self._position()
                self._free[at].add(inside)
                at = inside
            elif part == "endOptional" and opened:
                after = self._position()
                self._free[at].add(after)
                self._free[opened.pop()].add(after)
                at = after
            elif part.startswith("var;"):
                at = self._region(re.search(r'match="([^"]*)"', part), part, at)
            else:
                raise ValueError(f"unknown or unpaired markup <<{part}>>")
        if opened:
            raise ValueError("an optional region is not closed")
        return at

    def _region(self, match: re.Match | None, tag: str, at: int) -> int:
        after, rule = self._position(), match[1] if match else ""
        if bounds := _RANGE.fullmatch(rule):
            least, most = map(int, bounds.groups())
            for n in range(most + 1):
                if n >= least:
                    self._free[at].add(after)
                if n < most:
                    further = self._position()
                    self._any[at].add(further)
                    at = further
        elif _WORDINGS.fullmatch(rule):
            for wording in rule.split("|"):
                self._free[self._words(wording, at)].add(after)
        else:
            raise ValueError(f"<<{tag}>> needs match=\".{{m,n}}\" or wordings separated by |")
        return after

    def _reached(self, positions: set[int]) -> frozenset[int]:
        found, fresh = set(positions), list(positions)
        while fresh:
            further = self._free[fresh.pop()] - found
            found |= further
            fresh += further
        return frozenset(found)

    def _forget(self) -> None:
        self._numbers: dict[frozenset[int], int] = {}
        self._sets: list[frozenset[int]] = []
        self._next: list[dict[int, int]] = []
        self._accepted: list[list[int]] = []
        self._number(frozenset())
        self._number(self._start)

    def _number(self, positions: frozenset[int]) -> int:
        if positions not in self._numbers:
            self._numbers[positions] = len(self._sets)
            self._sets.append(positions)
            self._next.append({})
            self._accepted.append([self._ends[p] for p in positions if p in self._ends])
        return self._numbers[positions]

    def word_ids(self, text: bytes) -> np.ndarray:
        """Number of every word, 0 for words that no template has."""
        parts, at = [np.empty(0, np.int32)], 0
        while at < len(text):
            end = at + _AT_ONCE
            while end < len(text) and _FOLDED[text[end]] != 32:
                end += 1
            words = words_of(text[at:end])
            parts.append(np.fromiter(map(self.known.get, words, repeat(0)), np.int32, len(words)))
            at = end
        return np.concatenate(parts)

    def find(self, ids: np.ndarray) -> list[tuple[int, int, int]]:
        """Template number, first word and last word of each place, by first word.

        From one first word the longest text that a template accepts counts, and
        places inside an earlier place of the same template do not.
        """
        starts = np.flatnonzero(self.begins[ids])
        if not len(starts):
            return []
        if len(self._sets) > _REMEMBERED:
            self._forget()
        words, found, covered = ids.tolist(), [], {}
        for start in starts.tolist():
            state, at, last = 1, start, {}
            while state and at < len(words):
                word = words[at]
                after = self._next[state].get(word)
                if after is None:
                    reached = {q for p in self._sets[state] for q in (*self._moves[p].get(word, ()), *self._any[p])}
                    after = self._next[state][word] = self._number(self._reached(reached))
                state = after
                for template in self._accepted[state]:
                    last[template] = at
                at += 1
            for template, end in sorted(last.items()):
                if end > covered.get(template, -1):
                    covered[template] = end
                    found.append((template, start, end))
        return found


def find_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """Licences in the whole text of each row: doc_id, n_words and matches.

    A match has the template's label, whether it grants the licence or only names
    it, and its first and last word, counted from 0. Case, punctuation and white
    space do not matter. Null and empty texts have no words and no matches;
    repeated rows are searched each on their own, and an empty table gives no rows.
    Other columns are neither read nor returned.
    """
    templates = default_templates() if templates is None else templates
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenseAutomaton(templates)
        for batch in slices(batches, "text"):
            sizes, matches = [], []
            for text in batch["text"]:
                ids = automaton.word_ids(text.as_buffer().to_pybytes() if text.is_valid else b"")
                sizes.append(len(ids))
                matches.append([{"label": templates[t].label, "granted": templates[t].granted,
                                 "first_word": first, "last_word": last} for t, first, last in automaton.find(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(matches, _MATCHES)], ["doc_id", "n_words", "matches"])

    return docs.mapInArrow(search, f"doc_id {kind}, n_words long, matches {MATCHES}")


_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("granted", pa.bool_()), ("first_word", pa.int64()),
                               ("last_word", pa.int64())]))


def joined_labels(matches):
    """Distinct labels of a column of matches, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
