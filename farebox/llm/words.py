"""Token ids of whole texts, put together from the ids of their words."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Marks that end a word: no token reaches from a letter or digit into one of them.
MARKS = ".,;:!?|*#$%&"
#: Words that a Python worker remembers the ids of, and how many of them it always keeps.
REMEMBERED, KEPT = 150_000, 100_000
_AT_ONCE, _TEXTS = 128, 256


class WordIds:
    """Encodes words and remembers their ids, as little-endian unsigned 32-bit numbers.

    New words go to the tokenizer many at a time, parted by ``gap``, which
    holds a character that always becomes the one token ``gap_id``. A word's ids must not
    depend on its neighbours. With ``marks_apart``, neither do those of a mark at its end.
    ``threads``: whether the tokenizer may use threads of its own beside Spark's tasks.
    ``alone``: a tokenizer for words that hold the gap's character, if ``tokenizer`` can't encode them.
    """

    def __init__(self, tokenizer: Tokenizer, gap: str, gap_id: int, marks_apart: bool = True, threads: bool = False,
                 alone: Tokenizer | None = None):
        self.alone = alone or tokenizer
        self.tokenizer, self.gap, self.gap_id, self.marks_apart = tokenizer, gap, gap_id, marks_apart
        self.known: dict[str, bytes] = {}
        self.threads = str(threads).lower()

    def _ask(self, words: list[str]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = self.threads
        sign = self.gap.strip(" ")
        alone = [w for w in words if "<" in w or sign in w]  # could hold a special token or the gap itself
        rest = [w for w in words if "<" not in w and sign not in w]
        groups = [rest[at:at + _AT_ONCE] for at in range(0, len(rest), _AT_ONCE)]
        texts = [self.gap.join(group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            gaps = 4 * np.flatnonzero(ids == self.gap_id)
            raw, starts, ends = ids.tobytes(), [0, *(gaps + 4).tolist()], [*gaps.tolist(), 4 * len(ids)]
            self.known.update(zip(group, (raw[a:b] for a, b in zip(starts, ends))))
        for word, found in zip(alone, self.alone.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        marked = [w for w in words if self.marks_apart and w[-1] in MARKS and w[-2:-1].isalnum()]
        parts = set(words).difference(marked).union(w[:-1] for w in marked).union(w[-1] for w in marked)
        self._ask([p for p in parts if p not in self.known])
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in marked)

    def encode(self, texts: Iterable[list[str]]) -> Iterator[bytes]:
        """The ids of each text, given as its words."""
        texts = iter(texts)
        while some := list(islice(texts, _TEXTS)):
            if len(self.known) > REMEMBERED:  # the first ones met are the common ones
                self.known = dict(islice(self.known.items(), KEPT))
            self._learn([w for w in set().union(*some) if w not in self.known])
            for words in some:
                yield b"".join(map(self.known.__getitem__, words))
