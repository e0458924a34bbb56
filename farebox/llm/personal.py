"""Personal data: fixed patterns, and contexts learned from what these find.

Identifiers that the fixed patterns recognise are seeds. The two words before a seed form a
lexical pattern. Spark scores patterns by the identifiers and the ordinary words that follow
them anywhere in the corpus, and identifiers by their patterns, in turns. Identifiers that
trusted patterns find count as known from then on, and lead to further patterns.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import checkpointed, text_function

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place of the kind in KINDS, start, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
_CONTEXT_WORDS = 2
_FEWEST_DIGITS = 4
_EDGES = ".,:;()\"'"

#: Bits of the sieve that tells most uninteresting patterns apart, and bits in one of Spark's bitmaps.
_SIEVE, _BITMAP = 1 << 22, 1 << 15
#: Characters of a pattern's last word that are looked at first.
_HEAD = 3

#: Patterns that a task counts before it hands the counts on.
_MOST_COUNTS = 500_000

#: Turns of scoring, the fewest different known identifiers behind a trusted pattern, and its least score.
ROUNDS, SUPPORT, TRUST = 3, 3, 0.5


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Grown from each @ outwards, so that long texts without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by kind, leftmost first and without overlaps within a kind."""
    found = [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    digits = lambda m: "".join(_DIGIT.findall(m[0]))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and _luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def _unknown(word: str) -> bool:
    """Whether a word that no fixed pattern matches looks like an identifier."""
    return sum(map(str.isdigit, word)) >= _FEWEST_DIGITS


def _contexts(text: str, spans: list[Span]) -> list[tuple]:
    """(pattern, identifier, seed, start, end) of each seed and each unknown identifier."""
    if not spans and not _DIGIT.search(text):
        return []
    words = [(m.start(), m.end(), m[0]) for m in _WORD.finditer(text)]
    taken, found, k = sorted((start, end) for _, start, end in spans), [], 0
    for i, (start, end, word) in enumerate(words):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        seed = k < len(taken) and taken[k][0] < end
        if seed and taken[k][0] < start:
            continue  # a later word of the same identifier
        if i >= _CONTEXT_WORDS and (seed or _unknown(word)):
            plain = word.strip(_EDGES)
            begin = start + word.index(plain)
            pattern = " ".join(w.strip(_EDGES).lower() for _, _, w in words[i - _CONTEXT_WORDS:i])
            found.append((pattern, plain, seed, begin, begin + len(plain)))
    return found


def _ordinary(text: str, heads: frozenset[str], sieve: dict[int, bytes]) -> Counter:
    """How often each pattern that passes the sieve stands before an ordinary word.

    ``heads``: how the last words of the patterns begin, which rules out most places at once.
    """
    words, found = [w.strip(_EDGES) for w in text.lower().split()], []
    for i in [i for i, last in enumerate(words, 1) if last[:_HEAD] in heads]:
        if _CONTEXT_WORDS <= i < len(words) and not _unknown(words[i]):
            pattern = " ".join(words[i - _CONTEXT_WORDS:i])
            bitmap, bit = divmod(zlib.crc32(pattern.encode()) % _SIEVE, _BITMAP)
            if bitmap in sieve and sieve[bitmap][bit >> 3] >> (bit & 7) & 1:
                found.append((pattern, i))
    if found and (spans := base_spans(text)):
        starts, ends = zip(*(m.span() for m in _WORD.finditer(text)))
        known = {i for _, start, end in spans for i in range(bisect_right(ends, start), bisect_left(starts, end))}
        found = [(pattern, i) for pattern, i in found if i not in known]
    return Counter(pattern for pattern, _ in found)


def scan(text: Column) -> Column:
    """Column function: counts by kind, the base spans as text, and the contexts of identifiers.

    Positions are code points, ends exclusive. Null and empty texts have neither.
    """
    def rows(texts):
        for text in texts:
            spans = base_spans(text or "")
            kinds = [kind for kind, _, _ in spans]
            listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
            yield *map(kinds.count, range(4)), listed, [dict(zip(("pattern", "identifier", "seed", "start", "end"), c)) for c in _contexts(text or "", spans)]

    return text_function(rows, "n_email long, n_ip long, n_card long, n_phone long, base string, contexts array<struct<"
                               "pattern:string,identifier:string,seed:boolean,start:long,end:long>>")(text)


def ordinary_followers(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, misses): how often each of ``patterns`` stands before an ordinary word in ``docs``.

    A bitmap of fixed size keeps most other patterns from leaving their documents; a join
    removes the rest.
    """
    head = F.substring(F.substring_index("pattern", " ", -1), 1, _HEAD)
    heads = frozenset(row[0] for row in patterns.select(head).distinct().collect())
    place = F.crc32(F.col("pattern").cast("binary")) % _SIEVE
    bits = patterns.groupBy(F.floor(place / _BITMAP).alias("bitmap")).agg(F.bitmap_construct_agg(place % _BITMAP).alias("bits"))
    sieve = {row["bitmap"]: bytes(row["bits"]) for row in bits.collect()}
    if not sieve:
        return patterns.select("pattern", F.lit(0).cast("long").alias("misses"))

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of a whole task; they are handed on early only if there are very many patterns."""
        found = Counter()
        for batch in chain(batches, [None]):
            for text in batch["text"].to_pylist() if batch else ():
                found.update(_ordinary(text or "", heads, sieve))
            if found and (batch is None or len(found) > _MOST_COUNTS):
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["pattern", "misses"])
                found = Counter()

    found = docs.select("text").mapInArrow(added_up, "pattern string, misses long")
    return found.groupBy("pattern").agg(F.sum("misses").alias("misses")).join(patterns, "pattern", "left_semi")


def trusted_patterns(docs: DataFrame, contexts: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """Patterns that mostly introduce personal data, from ``docs`` and their (pattern, identifier, seed).

    A pattern's score is the mean score of what follows it in all documents, ordinary words
    counting zero; an identifier's is that of its best pattern, and one for seeds. Identifiers
    that score ``trust`` or more are known, and patterns before ``support`` known ones are scored.
    """
    edges = contexts.groupBy("pattern", "identifier").agg(F.max("seed").alias("seed"), F.count("*").alias("times"))
    often = edges.groupBy("pattern").count().where(F.col("count") >= support)
    edges = checkpointed(edges.join(often, "pattern", "left_semi"))  # no other can ever have support
    scored, misses = edges.withColumn("score", F.col("seed").cast("double")), None
    for turn in range(rounds):
        supported = checkpointed(
            scored.groupBy("pattern").agg(F.sum(F.col("score") * F.col("times")).alias("good"), F.sum("times").alias("times"),
                                          F.count_if(F.col("score") >= trust).alias("known")).where(F.col("known") >= support))
        new = supported.select("pattern") if misses is None else supported.join(misses, "pattern", "left_anti").select("pattern")
        if misses is None or not new.isEmpty():
            counted = checkpointed(new.join(ordinary_followers(docs, new), "pattern", "left").select("pattern", F.coalesce("misses", F.lit(0)).alias("misses")))
            misses = counted if misses is None else misses.union(counted)
        patterns = supported.join(misses, "pattern").select("pattern", (F.col("good") / (F.col("times") + F.col("misses"))).alias("pattern_score"))
        if turn < rounds - 1:
            known = edges.join(patterns, "pattern").groupBy("identifier").agg(F.max("pattern_score").alias("known"))
            scored = edges.join(known, "identifier", "left").withColumn(
                "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("known", F.lit(0.0))))
    return patterns.where(F.col("pattern_score") >= trust).select("pattern")


def find_personal(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: its doc_id, counts by kind, ``base`` spans and all ``spans``.

    Spans are listed by kind, then by start; those found by context come last. Repeated
    rows each get their own result; an empty table gives an empty one.
    """
    found = checkpointed(docs.select("doc_id", scan(docs["text"]).alias("found")).select("doc_id", "found.*")
                         ).withColumn("row", F.monotonically_increasing_id())
    contexts = found.select("row", F.inline("contexts"))
    new = (contexts.where("NOT seed").join(trusted_patterns(docs, contexts), "pattern", "left_semi")
           .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("new")))
    listed = F.transform("new", lambda s: F.concat_ws(":", F.lit("context"), s["start"], s["end"]))
    return (found.join(new, "row", "left").drop("row", "contexts")
            .withColumn("n_context", F.coalesce(F.size("new"), F.lit(0)).cast("long"))
            .withColumn("spans", F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.array_join(listed, ",")))
            .drop("new"))
