"""How the wording of each source differs from that of the others in its language.

Every task folds whole documents into stripes: for each term of a language, the number of
documents that hold it and its occurrences in each source. A task hands its stripes on when they
outgrow their share of memory; sorted by term, stripes of the same term then merge one after the
other. Probabilities are whole numbers of billionths, so results do not depend on the order of
additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import checkpointed

#: A term counts in a language if at least this many of its documents hold it.
LEAST_DOCUMENTS = 30
#: Terms reported for each source, and what is added to each count.
TOP_TERMS, SMOOTHING = 50, 5
SCALE = 10**9

#: Stripes are handed on when they take about this many bytes, and travel in batches of this many.
MEMORY, BATCH = 128 << 20, 8192

_STRIPE = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("docs", pa.int64()),
                     ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
_STRIPE_DDL = "lang string, term binary, docs long, sources array<string>, counts array<long>"
_VALUE = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.binary()), ("value", pa.int64())])
_VALUE_DDL = "lang string, source string, part string, item binary, value long"

#: Letters of ASCII in lower case and all bytes of other letters; the rest parts terms.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Stands in each language for a term that all documents hold, so that no source is forgotten.
_ANY = b""


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters and of characters beyond ASCII, only A-Z lower-cased."""
    return text.translate(_LETTERS).split()


def _batches(lang: str, terms: list[bytes], docs: list[int], counts: list[dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """Stripes of one language for Spark."""
    ends = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
    sources = pa.array(chain.from_iterable(counts), pa.string())
    numbers = pa.array(chain.from_iterable(c.values() for c in counts), pa.int64())
    columns = [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(terms), int))), pa.array(terms, pa.binary()), pa.array(docs, pa.int64()),
               pa.ListArray.from_arrays(ends, sources), pa.ListArray.from_arrays(ends, numbers)]
    whole = pa.RecordBatch.from_arrays(columns, schema=_STRIPE)
    yield from (whole.slice(at, BATCH) for at in range(0, len(terms), BATCH))


def _folded(batches: Iterator[pa.RecordBatch], memory: int = MEMORY) -> Iterator[pa.RecordBatch]:
    """The stripes of documents (lang, source, text); a term may come again after stripes were handed on."""
    stripes: dict[str, dict[bytes, list]] = {}
    used = 0

    def handed_on():
        for lang, terms in stripes.items():
            yield from _batches(lang, list(terms), *map(list, zip(*terms.values())))

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = stripes.setdefault(lang, {})
            found = Counter(terms_of(text))
            found[_ANY] = 0
            for term, n in found.items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = stripe = [0, {}]
                    used += len(term) + 400
                stripe[0] += 1
                counts = stripe[1]
                if source in counts:
                    counts[source] += n
                else:
                    counts[source] = n
                    used += 60
            if used > memory:
                yield from handed_on()
                stripes, used = {}, 0
    yield from handed_on()


def _joined(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Stripes with those of the same term as one; the stripes of a term begin at each of ``starts``."""
    sizes = pc.list_value_length(rows["sources"]).to_numpy()
    term = np.repeat(np.repeat(np.arange(len(starts)), np.diff(starts, append=rows.num_rows)), sizes)
    sources = rows["sources"].flatten().dictionary_encode()
    entry, place = np.unique(term * len(sources.dictionary) + sources.indices.to_numpy(), return_inverse=True)
    counts = np.zeros(len(entry), np.int64)
    np.add.at(counts, place, rows["counts"].flatten().to_numpy())
    term, source = np.divmod(entry, len(sources.dictionary))
    ends = pa.array(np.searchsorted(term, np.arange(len(starts) + 1)), pa.int32())
    first = rows.take(pa.array(starts))
    return pa.RecordBatch.from_arrays([first["lang"], first["term"], pa.array(np.add.reduceat(rows["docs"].to_numpy(), starts)),
                                       pa.ListArray.from_arrays(ends, sources.dictionary.take(pa.array(source))),
                                       pa.ListArray.from_arrays(ends, pa.array(counts))], schema=_STRIPE)


def _merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Stripes of the same term, which follow each other, as one; terms in too few documents go.

    The last term of a batch may go on in the next one and waits for it as one stripe.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        same = pc.and_(*(pc.equal(batch[c].slice(1), batch[c].slice(0, batch.num_rows - 1)) for c in ("lang", "term")))
        starts = np.concatenate([[0], np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1])
        last = _joined(batch.slice(starts[-1]), np.array([0]))
        # Most terms are rare: documents are added up for all, sources only for those that stay.
        stays = np.add.reduceat(batch["docs"].to_numpy(), starts) >= least
        stays |= pc.equal(batch["term"], _ANY).to_numpy(zero_copy_only=False)[starts]
        stays[-1] = False
        if stays.any():
            lengths = np.diff(starts, append=batch.num_rows)
            yield _joined(batch.filter(pa.array(np.repeat(stays, lengths))), np.cumsum([0, *lengths[stays][:-1]]))
    if last:
        yield last.filter(pc.or_(pc.greater_equal(last["docs"], least), pc.equal(last["term"], _ANY)))


def stripes_of(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, docs, sources, counts) of each term in at least ``least`` documents of its language."""
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text"))
    stripes = rows.mapInArrow(_folded, _STRIPE_DDL)
    return (stripes.repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(lambda batches: _merged(batches, least), _STRIPE_DDL))


def probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals), by long division in steps that stay within 64 bits.

    Exact for totals up to 9 * 10^15.
    """
    share, rest = np.divmod(counts, totals)
    for _ in range(3):  # three digits of the scale at a time
        more, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + more
    return share + 1


def _divergences(batches: Iterator[pa.RecordBatch], languages: dict[str, tuple[int, dict[str, int]]], top: int) -> Iterator[pa.RecordBatch]:
    """What a batch of merged stripes adds to the distance of each pair of sources, and its most typical terms."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            stripes = batch.filter(pc.equal(batch["lang"], lang))
            kept, sizes = languages[lang]
            terms = stripes.filter(pc.not_equal(stripes["term"], _ANY))
            place = pc.index_in(terms["sources"].flatten(), pa.array(sizes, pa.string())).to_numpy()
            counts = np.zeros((terms.num_rows, len(sizes) + 1), np.int64)
            counts[np.repeat(np.arange(len(counts)), pc.list_value_length(terms["sources"]).to_numpy()), place] = terms["counts"].flatten().to_numpy()
            counts[:, -1] = counts.sum(1)
            totals = np.array([*sizes.values(), sum(sizes.values())]) + SMOOTHING * kept
            p = probabilities(counts + SMOOTHING, totals) if len(counts) else counts
            names, words, whole = [s.encode() for s in sizes], terms["term"].to_pylist(), p[:, -1]
            for n, source in enumerate(sizes):
                apart = np.abs(p[:, :-1] - p[:, n:n + 1]).sum(0)
                typical = np.flatnonzero((counts[:, n] > 0) & (p[:, n] > whole))
                more = p[typical, n] - whole[typical]
                # Terms are in order, so that a stable sort leaves equal values in the order of their terms.
                best = np.argsort(-more, kind="stable")[:top]
                items = names[:n] + names[n + 1:] + [words[i] for i in typical[best]]
                values = np.concatenate([np.delete(apart, n), more[best]])
                parts = ["pair"] * (len(names) - 1) + ["term"] * len(best)
                columns = [lang] * len(items), [source] * len(items), parts, items, values
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, _VALUE.types)), schema=_VALUE)


def source_divergences(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and by which terms they stand out.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored, nulls count as ''
    and repeated rows as documents of their own. Returns (lang, source, part, item, value, rank):
    for part ``pair``, item is each other source and value the sum of all differences in the terms'
    probabilities; for part ``term``, item is one of the ``top`` terms that the source uses more
    often than its language. Ranks start at 1 with the largest value. An empty table gives no rows.

    The number of words in each source goes to all tasks; the result has a row for each pair of
    these numbers, so they are always the smaller part.
    """
    stripes = checkpointed(stripes_of(docs, least))
    sizes = (stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s"))
             .groupBy("lang", "s.sources").agg(F.sum("s.counts").alias("words")).collect())
    kept = {row["lang"]: row["count"] for row in stripes.where(F.octet_length("term") > 0).groupBy("lang").count().collect()}
    languages: dict[str, tuple[int, dict[str, int]]] = {}
    for lang, source, words in sorted(map(tuple, sizes)):
        languages.setdefault(lang, (kept.get(lang, 0), {}))[1][source] = words
    values = stripes.mapInArrow(lambda batches: _divergences(batches, languages, top), _VALUE_DDL)
    summed = values.groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
