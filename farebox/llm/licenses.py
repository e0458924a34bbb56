"""License scans: fixed phrases, and templates compiled into automata over words.

A template's mandatory words must all be there, in order and without others between them. Optional
regions may be skipped, and replaceable ones take a bounded number of any words. The automaton
follows all ways through a template at once, so that no text is read twice for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column

from farebox.llm.common import text_function
from farebox.llm.license_templates import TEMPLATES

#: Phrases that name a license, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Letters and digits of ASCII, in lower case, and all bytes of other characters; the rest parts words.
_WORDS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_MARKUP = re.compile(rb"\[|\]|<\w+:(\d+)>|[^\s\[\]<]+")


def words_of(text: str) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_WORDS).split()


class Template:
    """An automaton over words, built from a template's text.

    ``steps[state]`` holds the word that leads on (None: any word) and the next state; ``skips``
    leads past regions that may be absent.
    """

    def __init__(self, markup: str):
        self.steps: list[tuple[bytes | None, int] | None] = []
        self.skips: dict[int, list[int]] = {}
        opened, runs = [], [[]]
        for part in _MARKUP.finditer(markup.encode()):
            if part[0] == b"[":
                opened.append(len(self.steps))
                runs.append([])
            elif part[0] == b"]":
                self.skips.setdefault(opened.pop(), []).append(len(self.steps))
                runs.append([])
            elif part[1]:
                first, end = len(self.steps), len(self.steps) + int(part[1])
                self.steps += [(None, state + 1) for state in range(first, end)]
                for state in range(first + 1, end):
                    self.skips.setdefault(state, []).append(end)
                runs.append([])
            else:
                for word in words_of(part[0].decode()):
                    self.steps.append((word, len(self.steps) + 1))
                    if not opened:
                        runs[-1].append(word)
        self.end = len(self.steps)
        self.steps.append(None)
        self.first = {self.steps[state][0] for state in self._reached({0})}
        if None in self.first or opened:
            raise ValueError(f"a template starts with a word, and ends what it opens: {markup[:60]!r}")
        #: The longest run of mandatory words: a text without it cannot match.
        self.anchor = b" " + b" ".join(max(runs, key=len)) + b" "

    def _reached(self, states: set[int]) -> set[int]:
        """``states`` and all that skips lead to from them."""
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest match that begins at word ``start``."""
        states, found = self._reached({0}), None
        for at in range(start, len(words) + 1):
            if self.end in states:
                found = at
            if at == len(words):
                break
            ways = [self.steps[state] for state in states if state != self.end]
            states = self._reached({way[1] for way in ways if way[0] is None or way[0] == words[at]})
            if not states:
                break
        return found

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(start, end) of all matches, leftmost first and without overlaps."""
        free = 0
        for start, word in enumerate(words):
            if start >= free and word in self.first and (end := self.match(words, start)):
                yield start, end
                free = end


def places(line: bytes, phrase: bytes) -> Iterator[int]:
    """The words at which ``phrase`` begins in ``line``, where a space stands before and after each word."""
    sought, before, counted = b" " + phrase + b" ", 0, 0
    at = line.find(sought)
    while at >= 0:
        before += line.count(b" ", counted, at)
        counted = at
        yield before
        at = line.find(sought, at + 1)


def scan(text: Column, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None) -> Column:
    """Column function: which licenses a text names or contains, and where.

    ``n_base`` phrases begin at words ``first_word`` to ``last_word`` (null without one), counted from 0.
    ``labels`` are those of phrases and templates, ``spans`` the templates' label:start:end in words, and
    ``score`` is the share of all words that belong to either. Null, empty and wordless texts have
    none of these and score 0. Equal texts have equal results; texts may have any length.
    """
    patterns = {label: Template(markup) for label, markup in (TEMPLATES if templates is None else templates).items()}
    named = {phrase.encode(): label for phrase, label in (PHRASES if phrases is None else phrases).items()}

    def one(text: str | None) -> tuple:
        words = words_of(text or "")
        line = b" " + b" ".join(words) + b" "
        base = [(start, phrase) for phrase in named for start in places(line, phrase)]
        spans = sorted((start, end, label) for label, pattern in patterns.items() if pattern.anchor in line
                       for start, end in pattern.matches(words))
        if not base and not spans:
            return len(words), 0, None, None, "", "", 0.0, ""
        covered = sorted([(start, start + phrase.count(b" ") + 1) for start, phrase in base] + [span[:2] for span in spans])
        known = reached = 0
        for start, end in covered:
            known += max(0, end - max(start, reached))
            reached = max(reached, end)
        starts, labels = [start for start, _ in base], {named[phrase] for _, phrase in base}
        return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                ",".join(sorted(labels | {label for *_, label in spans})), known / len(words),
                ",".join(f"{label}:{start}:{end}" for start, end, label in spans))

    return text_function(lambda texts: map(one, texts), "n_words long, n_base long, first_word long, last_word long, "
                                                        "base_labels string, labels string, score double, spans string")(text)
