"""Removes passages that repeat anywhere in a corpus, to the byte.

Every string of ``length`` bytes holds an anchor: the short run of bytes inside it with the
smallest hash. Equal strings have equal anchors, so only strings whose anchors occur twice
can repeat, and they meet in the same block. Segments are the strings that share an anchor
in one text, joined; equal segments are counted, not copied. The suffixes of each block are
sorted with the help of a difference cover (see ``suffixes``), which finds the repeats.
Texts are cut at the places found; nothing else decides what goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import checkpointed
from farebox.llm.suffixes import repeated

LENGTH = 200
_RUN = 24
_SLICE = 1 << 20
_BLOCK = 1 << 22
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15
#: Beyond this many different segments of one anchor, their strings are counted one by one by Spark.
CROWDED = 30_000


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP = _DOWN = np.empty(0, np.uint64)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums that give the polynomial hash of any part of ``data``."""
    global _UP, _DOWN
    if len(_UP) < len(data) + 1:
        size = max(_SLICE + 4096, len(data) + 1)
        _UP, _DOWN = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[:len(data)])])


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    mixed = (sums[end] - sums[start]) * _DOWN[:len(sums)][start]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    count = len(values) - width + 1
    rows = -(-len(values) // width)
    blocks = np.full(rows * width, np.iinfo(np.uint64).max)
    blocks[:len(values)] = values
    blocks = blocks.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _segments(parts: list[tuple[int, int, bytes]], length: int) -> list[np.ndarray]:
    """Row number, start, strings, anchor hash and content hash of the segments of ``parts``.

    Parts are (row number, place in its text, bytes). A segment's first string starts at
    ``start``, and one starts at each of the next ``strings`` places.
    """
    data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
    sums = _sums(data)
    runs = _hashes(sums, slice(0, len(data) - _RUN + 1), slice(_RUN, len(data) + 1))
    order = runs & ~_PLACE | np.arange(len(runs), dtype=np.uint64)  # the first of equals
    anchor = (_window_minima(order, length - _RUN + 1) & _PLACE).astype(np.int64)
    sizes = np.array([len(p) for _, _, p in parts])
    begins = np.cumsum(sizes) - sizes
    strings = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(parts)), strings)
    at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings) + begins[owner]
    new = np.flatnonzero(np.diff(anchor[at], prepend=-1))
    first, count = at[new], np.diff(np.append(new, len(at)))
    part = owner[new]
    row, base = (np.array([p[i] for p in parts])[part] for i in (0, 1))
    return [row, first - begins[part] + base, count, runs[anchor[first]].view(np.int64),
            _hashes(sums, first, first + count + length - 1).view(np.int64)]


def segments(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, start, strings, anchor, content) of each segment of ``texts`` (text_key, data)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_key", "start", "strings", "anchor", "content"]
        for batch in batches:
            parts, size = [], 0

            def out() -> pa.RecordBatch:
                row, *columns = _segments(parts, length)
                return pa.RecordBatch.from_arrays([batch["text_key"].take(pa.array(row)), *map(pa.array, columns)], names)

            for row, data in enumerate(batch["data"]):
                data = data.as_py()
                for at in range(0, len(data) - length + 1, _SLICE // 2):
                    part = data[at:at + _SLICE // 2 + length - 1]
                    if size + len(part) > _SLICE:
                        yield out()
                        parts, size = [], 0
                    parts.append((row, at, part))
                    size += len(part)
            if parts:
                yield out()

    return texts.select("text_key", "data").mapInArrow(found, "text_key long, start long, strings long, anchor long, content long")


def _sorted_block(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Which strings of the segments (anchor, content, copies, data) repeat, as runs of places."""
    data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    sizes = np.array([len(r[3]) for r in rows])
    strings = sizes - length + 1
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), strings)
    at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    hit = repeated(data, at + begins[owner], length) | (np.array([r[2] for r in rows]) > 1)[owner]
    at, owner = at[hit], owner[hit]
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(new[1:], len(at)) - 1 if len(new) else new
    pick = owner[new]
    return pa.RecordBatch.from_arrays(
        [pa.array([rows[i][0] for i in pick], pa.int64()), pa.array([rows[i][1] for i in pick], pa.int64()),
         pa.array(at[new], pa.int64()), pa.array(at[last] + length, pa.int64())], ["anchor", "content", "begin", "end"])


def _repeats(bodies: DataFrame, length: int) -> DataFrame:
    """(anchor, content, begin, end): the repeated parts of the different segments ``bodies``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("anchor", "content", "copies", "data"))):
                if size > _BLOCK and row[0] != rows[-1][0]:
                    yield _sorted_block(rows, length)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield _sorted_block(rows, length)

    return (bodies.repartition("anchor").sortWithinPartitions("anchor")
            .select("anchor", "content", "copies", "data").mapInArrow(found, "anchor long, content long, begin long, end long"))


def _counted_repeats(bodies: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many segments: every string is a row, and equal ones are counted."""
    start = F.explode(F.sequence(F.lit(1), F.length("data") - length + 1))
    strings = bodies.select("anchor", "content", "copies", "data", start.alias("at")).select(
        "anchor", "content", "copies", "at", F.sha2(F.substring("data", F.col("at"), F.lit(length)), 256).alias("string"))
    often = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    return strings.join(often, "string").select("anchor", "content", (F.col("at") - 1).cast("long").alias("begin"),
                                                (F.col("at") - 1 + length).cast("long").alias("end"))


def repeated_parts(texts: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(text_key, parts) of the ``texts`` (text_key, data) with repeated strings; parts may overlap.

    Equal texts share a key; they count as often as they occur.
    """
    found = segments(texts, length)
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = checkpointed(found.join(shared, "anchor", "left_semi"))
    one = F.struct("text_key", "start", "strings")
    bodies = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(one).alias("one")).select("anchor", "content", "copies", "one.*")
    wanted = bodies.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "content", "copies", "start", "strings")).alias("wanted"))
    cut = F.substring("data", (F.col("start") + 1).cast("int"), (F.col("strings") + length - 1).cast("int"))
    crowds = bodies.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor")
    bodies = (texts.dropDuplicates(["text_key"]).join(wanted, "text_key").select("data", F.inline("wanted"))
              .select("anchor", "content", "copies", cut.alias("data")))
    if crowds.isEmpty():
        repeats = _repeats(bodies, length)
    else:
        bodies, crowds = checkpointed(bodies), checkpointed(crowds)
        repeats = (_repeats(bodies.join(crowds, "anchor", "left_anti"), length)
                   .union(_counted_repeats(bodies.join(crowds, "anchor", "left_semi"), length)))
    part = F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    return found.join(repeats, ["anchor", "content"]).groupBy("text_key").agg(F.collect_set(part).alias("parts"))


def cut_parts(data: bytes, parts: list[dict[str, int]]) -> tuple[bytes, int]:
    """``data`` without ``parts``, and how many separate pieces went."""
    kept, at, pieces = [], 0, 0
    for begin, end in sorted((p["begin"], p["end"]) for p in parts):
        if begin > at or not pieces:
            kept.append(data[at:begin])
            pieces += 1
        at = max(at, end)
    return b"".join(kept) + data[at:], pieces


def without_repeats(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(row, cut) for each row of ``docs``: the row itself, and what is left of its text.

    ``cut`` has the remaining bytes ``kept``, ``n_bytes`` before, ``n_removed`` and ``n_spans``,
    the number of separate pieces removed. A byte goes if it lies in a string of ``length``
    bytes that also starts elsewhere, in the same text or another, overlaps included. Of
    repeated rows each loses all that they share. Null texts count as empty.
    """
    texts = docs.select(F.xxhash64(docs["text"]).alias("text_key"), docs["text"].cast("binary").alias("data")).where("data IS NOT NULL")
    parts = repeated_parts(texts, length, crowded)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(docs["text"]).alias("text_key"))

    def cut(data: pa.Array, parts: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(data.to_pylist(), parts.to_pylist()):
            text = text or b""
            kept, pieces = cut_parts(text, gone or [])
            out.append({"kept": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": pieces})
        return pa.array(out, pa.struct({"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}))

    cut.__annotations__ = {"data": pa.Array, "parts": pa.Array, "return": pa.Array}
    cutting = F.arrow_udf(cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    return (rows.join(parts, "text_key", "left")
            .select("row", cutting(F.col("row.text").cast("binary"), "parts").alias("cut")))


def readable(data: Column) -> Column:
    """Column function: bytes as text, without characters that a cut left incomplete."""
    def read(data: pa.Array) -> pa.Array:
        return pa.array([None if d is None else d.decode(errors="ignore") for d in data.to_pylist()], pa.string())

    read.__annotations__ = {"data": pa.Array, "return": pa.Array}
    return F.arrow_udf(read, "string")(data)
