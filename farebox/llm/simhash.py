"""SimHash near-duplicates, their pairs sifted by tables of distances to reference fingerprints.

Two fingerprints within k bits of each other are also within k of each other in their distance
to any third one. Each fingerprint therefore carries its distances to a fixed set of pivots;
a pair whose distances differ by more than k for some pivot is discarded, and only the rest
are compared bit by bit. Pairs meet where two of the k + 2 blocks of their bits are equal,
which k differing bits cannot prevent, so no fingerprint is compared with the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import checkpointed, text_function
from farebox.llm.components import connected_components

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, np.uint64)
_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The majority of each bit over the hashes of all shingles, as a signed 64-bit number.

    A-Z are lower-cased and words parted by ASCII white space. A text of fewer words than a
    shingle is one shingle; null and wordless texts have the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        some = hashes[at:at + _AT_ONCE].astype("<u8")
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column function: ``simhash`` of each text."""
    return text_function(lambda texts: [(simhash(t, shingle),) for t in texts], "f long")(text)["f"]


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[at], at):
        at = up
    return at


def _links(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same key (sorted): enough to join what is in reach.

    Rows are compared with the next one, then the one after it, and so on, as long as keys
    agree; a pair that is already joined through others gives no further link.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    parent, found = np.arange(len(keys)), []
    left = np.arange(len(keys) - 1)
    for step in range(1, len(keys)):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        near = left
        for pivot in range(len(PIVOTS)):
            near = near[np.abs(table[near, pivot] - table[near + step, pivot]) <= bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= bits]
        for i in near[_roots(parent, near) != _roots(parent, near + step)]:
            a, b = _roots(parent, np.array([i, i + step]))
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((i, i + step))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _linked(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """``_links`` over rows sorted by key; the last key of a batch waits for the next batch."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def out(keys, prints):
        a, b = _links(keys, prints, bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        yield out(keys[:whole], prints[:whole])
        keys, prints = keys[whole:], prints[whole:]
    yield out(keys, prints)


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints of ``print`` within ``bits`` of each other."""
    edges = [64 * i // (bits + 2) for i in range(bits + 3)]
    masks = [((1 << (end - start)) - 1) << start for start, end in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*(F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(signed(x | y))))
                     for n, (x, y) in enumerate(combinations(masks, 2))))
    return (prints.select("print", F.explode(keys).alias("key")).repartition("key").sortWithinPartitions("key", "print")
            .mapInArrow(lambda batches: _linked(batches, bits), "a long, b long"))


def near_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, text_hash, print, component_id) of each row; component_id: the smallest doc_id
    that links of ``bits`` or fewer differing bits reach.

    Equal fingerprints count once in the search, so that many copies of a text cost no more
    than one. A group whose doc_ids are all null has a null component_id.
    """
    text = docs["text"]
    rows = checkpointed(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle).alias("print")))
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    # Which of many equivalent links are given depends on the order of rows, so they are found once.
    groups = connected_components(checkpointed(near_links(prints.select("print"), bits)))
    grouped = (prints.join(groups, prints["print"] == groups["node"], "left")
               .select("print", "first", F.coalesce("component", "print").alias("component")))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(grouped.join(least, "component").select("print", "component", "component_id"), "print")


def one_of_each_group(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest doc_id.

    Null doc_ids come last; of rows with the same doc_id, the smallest hash of the text stays.
    """
    groups = near_groups(docs, shingle, bits)
    order = F.struct(F.col("doc_id").isNull().alias("_none"), F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_hash"))
    chosen = groups.groupBy("component").agg(F.min(order).alias("o")).select("o.*")
    keys = ["_none", "_id", "_hash"]
    keyed = docs.select(F.struct("*").alias("row"), docs["doc_id"].isNull().alias("_none"),
                        F.coalesce(docs["doc_id"], F.lit(0)).alias("_id"), F.xxhash64(docs["text"]).alias("_hash"))
    return keyed.join(chosen, keys).dropDuplicates(keys).select("row.*")
