"""Document fingerprints from closed syncmers.

A run of k words is an anchor if the smallest of the hashes inside it is its first or its
last one. That depends on the run alone, so an edit elsewhere in the text leaves its anchors
in place, and at least one run in every k - 1 is chosen. Anchors that two texts share tell
which places in them correspond. A fingerprint keeps the smallest hashes among all anchors,
an eighth of them in long texts; below the larger hashes that either leaves out, two
fingerprints are complete, and what they have in common there estimates how much of their
texts agrees.

Everything is made of SQL functions, for Spark to run without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 4
#: The fewest anchors in the fingerprint of a text that has them, and the share kept beyond.
SIZE, SHARE = 32, 8
_DIGITS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column, words: int = WORDS) -> Column:
    """All closed syncmers of a text in order: an array of (hash, at), hashes having 32 bits.

    ``at`` is the place of the run's first word. Words are parted by ASCII white space, and cut
    after 12 characters for scripts that write none. A text of fewer words than a run has one
    anchor; without a word, none.
    """
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([^ \t-\r]{1,12})"), F.lit(1))
    hashes = F.transform(parts, lambda w: F.xxhash64(w))

    def chosen(h: Column) -> Column:
        run = lambda i: [F.get(h, i + n) for n in range(words)]
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        closed = F.filter(starts, lambda i: F.least(*run(i)).isin(F.get(h, i), F.get(h, i + words - 1)) | (F.size(h) < words))
        found = F.transform(closed, lambda i: F.struct(F.xxhash64(*run(i)).bitwiseAND(0xFFFFFFFF).alias("hash"), i.alias("at")))
        return F.when(F.size(h) > 0, found).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))
    return _let(hashes, chosen)


def fingerprint(text: Column, words: int = WORDS, size: int = SIZE, share: int = SHARE) -> Column:
    """The smallest different anchors of a text in ascending order: ``size``, or one in ``share`` if that is more."""
    ordered = F.sort_array(F.array_distinct(anchors(text, words)["hash"]))
    return _let(ordered, lambda all_: F.slice(all_, F.lit(1), F.greatest(F.lit(size), F.floor(F.size(all_) / share).cast("int"))))


def likeness(one: Column, other: Column, size: int = SIZE) -> Column:
    """The estimated share of anchors that two texts have in common, from 0 to 1.

    Two texts without any anchor are alike.
    """
    limit = lambda prints: F.when(F.size(prints) < size, F.lit(1 << 32)).otherwise(F.element_at(prints, -1))
    below = lambda prints, top: F.filter(prints, lambda h: h <= top)
    common = _let(F.least(limit(one), limit(other)), lambda top: F.struct(
        F.size(F.array_intersect(below(one, top), below(other, top))).alias("both"),
        F.size(F.array_union(below(one, top), below(other, top))).alias("either")))
    return _let(common, lambda c: F.when(c["either"] == 0, 1.0).otherwise(c["both"] / F.greatest(c["either"], F.lit(1))))


def shared_places(one: Column, other: Column) -> Column:
    """Where two texts correspond: (at, other_at) of each anchor of ``one`` that ``other`` has as well.

    Both are arrays from :func:`anchors`. An anchor that ``other`` repeats stands for its first place there.
    """
    hashes = other["hash"]
    met = F.filter(one, lambda a: F.array_contains(hashes, a["hash"]))
    return F.transform(met, lambda a: F.struct(a["at"].alias("at"), F.get(other["at"], F.array_position(hashes, a["hash"]).cast("int") - 1).alias("other_at")))


def as_text(prints: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits, eight for each anchor."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.lower(F.hex(h)), _DIGITS, "0")), "")
