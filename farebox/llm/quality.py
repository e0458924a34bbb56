"""Quality rules: text statistics, and a decision list learned from labelled documents.

Sequential covering learns one rule at a time, a conjunction of thresholds that marks bad
documents. A rule grows on two thirds of the labelled rows, is pruned on the rest, and the
rows it covers are taken out before the next one. The list becomes one Spark conditional
expression, so that it can be read, reviewed and applied without Python.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import hash_sample, text_function

_SPACE = b"\t\n\x0b\x0c\r "
_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?.,;:"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")

#: Labelled documents that a decision list is learned from, at most.
TRAINING_ROWS = 20_000


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words which the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + _WINDOW - max(start, end)
            end = start + _WINDOW
    return covered


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text. Words are parted by ASCII white space."""
    raw = (text or "").encode()
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text or "") - without(_SPACE), without(_SYMBOLS), len(lines) - len(set(lines)),
            _repeated_words(words), without(_UPPER), without(_MARKS), len(lines))


def text_counts(text: Column) -> Column:
    """Column function: ``count_text`` of each text; a null text counts as one without words."""
    fields = ", ".join(f"{name} long" for name in COUNTS)
    return text_function(lambda texts: [count_text(t) for t in texts], fields)(text)


def features(counts: Column) -> dict[str, Column]:
    """What rules may test, by name: shares and means that don't depend on a text's length."""
    per = lambda name, of: counts[name] / F.greatest(counts[of], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "upper_per_char": per("n_upper", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], rows: int) -> np.ndarray:
    hit = np.ones(rows, bool)
    for c in rule:
        hit &= (table[c.feature] >= c.threshold) == c.above
    return hit


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of the largest information gain until no good row is covered."""
    rule: Rule = ()
    hit = np.ones(len(bad), bool)
    while (hit & ~bad).any():
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        best, chosen = 1e-9, None
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[hit], np.linspace(0, 1, 65), method="nearest")):
                over = hit & (values >= threshold)
                p1, n1 = (over & bad).sum(), (over & ~bad).sum()
                for above, p2, n2 in ((True, p1, n1), (False, p - p1, n - n1)):
                    if p2:
                        gain = p2 * (np.log2(p2 / (p2 + n2)) - np.log2(p / (p + n)))
                        if gain > best:
                            best, chosen = gain, Condition(name, above, float(threshold))
        if chosen is None:
            break
        rule += (chosen,)
        hit &= (table[chosen.feature] >= chosen.threshold) == chosen.above
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 16) -> list[Rule]:
    """An ordered list of rules for bad rows; learning ends when a rule is right too rarely.

    ``precision``: the share of bad rows among those that a rule covers in the pruning part.
    """
    order = np.random.default_rng(0).permutation(len(bad))
    held = np.zeros(len(bad), bool)
    held[order[::3]] = True
    left, rules = np.ones(len(bad), bool), []
    part = lambda rows: ({k: v[rows] for k, v in table.items()}, bad[rows])
    while len(rules) < most_rules and (left & bad & ~held).any():
        rule = _grow(*part(left & ~held))
        check, truth = part(left & held)

        def worth(r: Rule) -> float:
            hit = _covers(r, check, len(truth))
            return ((hit & truth).sum() - (hit & ~truth).sum()) / max(hit.sum(), 1)

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())
        hit = _covers(rule, check, len(truth))
        if not rule or not hit.any() or (hit & truth).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~_covers(rule, table, len(bad))
    return rules


def rejected_by(rules: list[Rule], counts: Column) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    named, chain = features(counts), None
    for number, rule in enumerate(rules, 1):
        tests = [named[c.feature] >= c.threshold if c.above else named[c.feature] < c.threshold for c in rule]
        holds = tests[0]
        for test in tests[1:]:
            holds = holds & test
        chain = F.when(holds, number) if chain is None else chain.when(holds, number)
    return F.lit(None).cast("int") if chain is None else chain


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from documents labelled with ``quality`` 0 or 1, ``rows`` at most.

    Labels without a quality or a document, and documents without a doc_id, teach nothing.
    An id with several labels is bad if one of them says so.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")))
    sample = hash_sample(known, F.col("doc_id"), rows)
    counted = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
               .select("bad", text_counts(F.col("text")).alias("counts")))
    data = counted.select("bad", *(c.alias(n) for n, c in features(F.col("counts")).items())).toPandas()
    bad = data.pop("bad").to_numpy(bool)
    return learn_rules({name: data[name].to_numpy(float) for name in data}, bad)


def verdict(text: Column, rules: list[Rule]) -> Column:
    """Column function: a struct of the counts, ``base_failed``, ``rule`` and ``kept``.

    A text fails outright with under ten words, or with over a fifth of its words in
    repeated windows; then the learned list decides. Null and empty texts have no words
    and fail. Rows are judged one by one, so repeated rows get the same verdict.
    """
    c = text_counts(text)
    failed = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
    rule = rejected_by(rules, c)
    return F.struct(*(c[name].alias(name) for name in COUNTS), failed.alias("base_failed"),
                    rule.alias("rule"), (~failed & rule.isNull()).alias("kept"))
