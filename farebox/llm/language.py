"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; each filter's largest response
in a window feeds a softmax over the languages. As the input is bytes, a filter is a table of
weights by place and byte, and a convolution is a sum of table look-ups. The network is
trained with numpy on labelled texts; whole texts are scored window by window.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.common import text_function

WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOW = 256
UNKNOWN = "und"

#: Different texts of each language that a network is trained on, at most, and windows taken from each.
TRAINING_ROWS, WINDOWS_EACH = 1_000, 4

_STEPS, _BATCH, _RATE = 600, 128, 0.02
_AT_ONCE = 1_024
_LETTER = re.compile(r"[^\W\d_]")  # also fractions and Roman numerals, which are no letters


def windows(raw: bytes) -> np.ndarray:
    """The bytes as rows of ``WINDOW``, the last one padded with spaces."""
    rows = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """``filters[w]``: weights by place, byte and filter; ``out``: by filter and language."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str]) -> ByteNetwork:
        random = np.random.default_rng(0)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, {w: draw(w, 256, FILTERS) for w in WIDTHS}, draw(len(WIDTHS) * FILTERS, len(languages)),
                   np.zeros(len(languages), np.float32))

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each window, not below zero, and where it is."""
        best, where = [], []
        for width, weights in self.filters.items():
            places = rows.shape[1] - width + 1
            sums = weights[0][rows[:, :places]]
            for at in range(1, width):
                sums += weights[at][rows[:, at:at + places]]
            where.append(sums.argmax(1))
            best.append(np.take_along_axis(sums, where[-1][:, None], 1)[:, 0])
        return np.maximum(np.hstack(best), 0), np.hstack(where)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.out + self.bias
        grown = np.exp(scores - scores.max(1, keepdims=True))
        return grown / grown.sum(1, keepdims=True)

    def train(self, rows: np.ndarray, truth: np.ndarray) -> None:
        """Stochastic gradient descent on windows and the numbers of their languages."""
        random = np.random.default_rng(1)
        for step in range(_STEPS):
            some = random.integers(0, len(rows), _BATCH)
            pooled, where = self.pooled(rows[some])
            error = self.probabilities(pooled)
            error[np.arange(_BATCH), truth[some]] -= 1
            back = error @ self.out.T * (pooled > 0)
            rate = _RATE * (1 - step / _STEPS)
            self.out -= rate * pooled.T @ error / _BATCH * 8
            self.bias -= rate * error.mean(0) * 8
            for n, (width, weights) in enumerate(self.filters.items()):
                part = slice(n * FILTERS, (n + 1) * FILTERS)
                for at in range(width):
                    seen = rows[some][np.arange(_BATCH)[:, None], where[:, part] + at]
                    np.subtract.at(weights[at], (seen, np.arange(FILTERS)), rate * back[:, part])

    def pair_tables(self) -> list[tuple[int, int, list[tuple[int, np.ndarray]]]]:
        """Filters with the weights of neighbouring places summed for each pair of bytes."""
        tables = []
        for width, weights in self.filters.items():
            looks = [(at, (weights[at][:, None] + weights[at + 1][None]).reshape(-1, FILTERS)) for at in range(0, width - 1, 2)]
            if width % 2:
                looks.append((width - 1, weights[-1]))
            tables.append((width, looks))
        return tables

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and its mean probability over all windows of the text."""
        known = [i for i, t in enumerate(texts) if any(m[0].isalpha() for m in _LETTER.finditer(t or ""))]
        found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
        if not known or not self.languages:
            return found
        total, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        waiting, owners = [], []

        def score() -> None:
            rows, owner = np.concatenate(waiting), np.repeat(*np.array(owners).T)
            for at in range(0, len(rows), _AT_ONCE):
                np.add.at(total, owner[at:at + _AT_ONCE], self.probabilities(self._fast(rows[at:at + _AT_ONCE])))
            np.add.at(seen, owner, 1)
            waiting.clear()
            owners.clear()

        for i in known:
            waiting.append(windows(texts[i].encode()))
            owners.append((i, len(waiting[-1])))
            if sum(n for _, n in owners) >= _AT_ONCE:
                score()
        if waiting:
            score()
        for i in known:
            best = total[i].argmax()
            found[i] = self.languages[best], min(1.0, float(total[i][best] / seen[i]))
        return found

    def _fast(self, rows: np.ndarray) -> np.ndarray:
        """The same as ``pooled``, by pairs of bytes."""
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        best = []
        for width, looks in self.tables:
            places = rows.shape[1] - width + 1
            sums = None
            for at, table in looks:
                part = table.take((pairs if len(table) > 256 else rows)[:, at:at + places], 0)
                sums = part if sums is None else np.add(sums, part, out=sums)
            best.append(sums.max(1))
        return np.maximum(np.hstack(best), 0)

    @property
    def tables(self) -> list:
        if not hasattr(self, "_tables"):
            self._tables = self.pair_tables()
        return self._tables


def _spread(text: Column) -> Column:
    """``WINDOWS_EACH`` windows from all over each text, joined."""
    def pick(text: str) -> bytes:
        rows = windows(text.encode())
        return rows[np.unique(np.linspace(0, len(rows) - 1, WINDOWS_EACH).astype(int))].tobytes()

    return text_function(lambda texts: [(pick(t or ""),) for t in texts], "data binary")(text)["data"]


def fit_network(docs: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Train on ``rows`` different texts of each ``lang`` in ``docs``, so that rare languages are learned too."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("h"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("h"), "h"))
    chosen = known.select("lang", "h").distinct().withColumn("place", place).where(F.col("place") <= rows).drop("place")
    sample = known.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"]).select("lang", _spread(F.col("text")).alias("data")).collect()
    languages = sorted({row["lang"] for row in sample})
    network = ByteNetwork.untrained(languages)
    if len(languages) > 1:
        parts = [(windows(bytes(row["data"])), languages.index(row["lang"])) for row in sorted(sample)]
        network.train(np.concatenate([w for w, _ in parts]), np.repeat([n for _, n in parts], [len(w) for w, _ in parts]))
    return network


def language_of(text: Column, network: ByteNetwork) -> Column:
    """Column function: ``lang`` and ``score`` of each text; ``und`` and 0 without any letter."""
    return text_function(network.predict, "lang string, score double")(text)
