"""Secret scan: fixed patterns, and automata inferred from what these find.

Credentials that stand behind a telling name (``token = "..."``) label themselves. An
automaton inferred from a sample of them scores every other token, and the parts between its
separators, and finds keys of the same format wherever they stand. Where known credentials
include some of letters or digits alone, a second automaton, of ordinary words, keeps these apart.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.automata import Automaton, infer
from farebox.llm.common import hash_sample, text_function

KINDS = ("assign", "access", "hex", "format")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SHORTEST_VALUE = 8
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{_SHORTEST_VALUE},}}")
_SEPARATOR = re.compile(r"[+/_.=-]")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")

#: Credentials that the automaton is inferred from, at most; as many words for the one of ordinary words.
TRAINING_ROWS = 1_000


def _longest_word(text: str) -> int:
    return max(map(len, text.split()), default=0)


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost first and without overlaps within a kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _SHORTEST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if _longest_word(text) >= 32:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _values(text: str | None) -> list[str]:
    """The credentials behind telling names, without name and quotes."""
    return [_ASSIGN.match(text, start)[2] for start, kind, _ in base_spans(text or "") if kind == 0]


def _mixed(token: str) -> bool:
    """Whether a token has both letters and digits, as few ordinary words do."""
    return bool(_DIGIT.search(token) and _LETTER.search(token))


@dataclass(frozen=True)
class FormatModel:
    """Tokens of ``shortest`` characters or more, at least as likely as ``threshold``, have the format of known credentials.

    With ``plain``, so may tokens of letters or digits alone, if ``ordinary`` finds them less likely.
    """

    automaton: Automaton
    threshold: float
    shortest: int
    plain: bool = False
    ordinary: Automaton | None = None

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """Likely credentials that overlap none of the ``known`` spans."""
        if not self.plain and not _DIGIT.search(text):
            return []
        found, at = [], 0
        for start, _, end in [*known, (len(text), 0, len(text))]:
            for m in _CANDIDATE.finditer(text, at, max(at, start)):
                if len(m[0]) >= self.shortest and (self.plain or _mixed(m[0])):
                    found += [(m.start() + a, 3, m.start() + b) for a, b in self._parts(m[0])]
            at = max(at, end)
        return found

    def _parts(self, token: str) -> list[tuple[int, int]]:
        """Where credentials stand in a token: all of it, or parts that begin and end at separators."""
        def fits(start: int, end: int) -> bool:
            if end - start < self.shortest or token[end - 1] == ".":  # a full stop ends the sentence, not the key
                return False
            return self.plain or bool(_DIGIT.search(token, start, end) and _LETTER.search(token, start, end))

        cuts = sorted({0, len(token), *(at for m in _SEPARATOR.finditer(token) for at in m.span())})
        parts = self.automaton.likely_parts(token, cuts, self.threshold, fits)
        return [(a, b) for a, b in parts if _mixed(token[a:b]) or not self._is_word(token[a:b])]

    def _is_word(self, token: str) -> bool:
        return self.ordinary is not None and self.ordinary.likelihood(token) >= self.automaton.likelihood(token)


def _ordinary_words(docs: DataFrame, rows: int) -> Automaton | None:
    """The automaton of words and numbers that ``docs`` hold more than once, which random keys hardly are."""
    words = F.regexp_extract_all("text", F.lit(rf"\b([A-Za-z]{{{_SHORTEST_VALUE},}}|[0-9]{{{_SHORTEST_VALUE},}})\b"))
    repeated = docs.select(F.explode(words).alias("word")).groupBy("word").count().where("count > 1")
    found = [row["word"] for row in hash_sample(repeated, F.col("word"), rows).collect()]
    return infer(found) if found else None


def fit_format(docs: DataFrame, rows: int = TRAINING_ROWS) -> FormatModel | None:
    """Infer the format of credentials from ``rows`` of those in ``docs``; None if it has none.

    Ordinary words are looked up only if some of these credentials are letters or digits alone.
    """
    values = text_function(lambda texts: [(_values(t),) for t in texts], "v array<string>")(F.col("text"))
    found = docs.select(F.explode(values["v"]).alias("value")).distinct()
    examples = [row[0] for row in hash_sample(found, F.col("value"), rows).collect()]
    if not examples:
        return None
    automaton = infer(examples)
    scores = sorted(map(automaton.likelihood, examples))
    plain, shortest = not all(map(_mixed, examples)), min(map(len, examples))
    ordinary = _ordinary_words(docs, rows) if plain else None
    return FormatModel(automaton, scores[len(scores) // 20], shortest, plain, ordinary)


def all_spans(text: str | None, model: FormatModel | None) -> tuple[list[Span], list[Span]]:
    """The fixed patterns' spans, and those together with the model's."""
    base = base_spans(text or "")
    return base, sorted(base + model.spans(text or "", base)) if model else base


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(text: Column, model: FormatModel | None) -> Column:
    """Column function: counts by kind, a digest of the base spans, and all spans as text.

    Positions are code points, ends exclusive. Null and empty texts have no spans.
    """
    def rows(texts):
        for text in texts:
            base, spans = all_spans(text, model)
            kinds = [kind for _, kind, _ in spans]
            yield (*map(kinds.count, range(4)), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans))

    fields = "n_assign long, n_access long, n_hex long, n_format long, base_sha256 string, spans string"
    return text_function(rows, fields)(text)


def redacted(text: Column, model: FormatModel | None, mark: str = "[secret]") -> Column:
    """Column function: the text with each secret replaced by ``mark``; null stays null."""
    def clean(text: str | None) -> str | None:
        spans = all_spans(text, model)[1]
        if not spans:
            return text
        kept, at = [], 0
        for start, _, end in spans:
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join(kept) + text[at:]

    return text_function(lambda texts: [(clean(t),) for t in texts], "text string")(text)["text"]
