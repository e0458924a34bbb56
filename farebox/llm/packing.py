"""Best-fit packing of tokenised documents into sequences, by minimum bin slack.

Each sequence takes the longest piece left, then the combination of other lengths that fills
it best: a subset sum over a bitset of reachable totals finds it. Pieces of a length are
interchangeable, so the choice needs only the number of pieces of each length, and one
combination serves as many sequences as the counts allow. Spark counts, numbers and places
the pieces; the driver sees one number for each possible length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.common import checkpointed, text_function, with_positions
from farebox.llm.word_bpe import WordBpe

CAPACITY = 4096
END_ID = 1


@lru_cache(2)
def _encoder(tokenizer: str) -> WordBpe:
    return WordBpe(tokenizer)


def _kind(tokenizer: str) -> str:
    """How ids are stored: as numbers of 16 bits where the vocabulary has no larger ones."""
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def pieces_of(text: Column, tokenizer: str, capacity: int = CAPACITY) -> Column:
    """Column function: (start, length, digest, data) of each piece of a text's ids and the end id.

    ``data`` holds the ids as :func:`_kind` says, ``digest`` is their CRC-32 as little-endian numbers
    of 32 bits. ``tokenizer``: the JSON of a lower-casing word-level BPE. Only texts of more than
    ``capacity`` ids are cut. Null and empty texts have the end id alone.
    """
    kind = _kind(tokenizer)

    def rows(texts):
        for text in texts:
            ids = _encoder(tokenizer).encode(text or "") + END_ID.to_bytes(4, "little")
            pieces = [(at // 4, ids[at:at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
            yield [{"start": start, "length": len(piece) // 4, "digest": zlib.crc32(piece), "data": np.frombuffer(piece, "<u4").astype(kind).tobytes()}
                   for start, piece in pieces],
    return text_function(rows, "pieces array<struct<start:long,length:long,digest:long,data:binary>>")(text)["pieces"]


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, with repeats, whose sum comes closest to ``room`` from below.

    ``counts``: how many pieces of each length are left. Bit n of ``reach`` says that some
    of the lengths seen so far add up to n.
    """
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(times, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & within
            left, times = left - take, 2 * times
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


@dataclass(frozen=True)
class Plan:
    """Where pieces go, numbered by length: run i holds those from ``first[i]`` on.

    A run's pieces fill ``each[i]`` places side by side from ``offset[i]`` in every one of the
    sequences from ``sequence[i]`` on.
    """

    first: np.ndarray
    length: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.first, position, "right") - 1
        place = position - self.first[run]
        return self.sequence[run] + place // self.each[run], self.offset[run] + place % self.each[run] * self.length[run]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Combine lengths into sequences until no piece is left."""
    lengths = sorted(counts)
    taken = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist()))
    left, runs, sequence = {n: counts[n] for n in lengths if counts[n]}, [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest({n: c for n, c in rest.items() if c}, capacity - longest)]
        need = {n: chosen.count(n) for n in dict.fromkeys(chosen)}
        times, offset = min(left[n] // k for n, k in need.items()), 0
        for n, k in need.items():
            runs.append((taken[n], n, k, sequence, offset))
            taken[n] += k * times
            left[n] -= k * times
            offset += k * n
            if not left[n]:
                del left[n]
        sequence += times
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, digest, ids, sequence_id, offset) of each piece of ``docs``.

    ``ids`` are the piece's token ids and ``digest`` their CRC-32, as 32-bit numbers; a sequence is the ids of its pieces by ``offset``, which
    lie in it without gaps. Repeated rows are packed each for itself; an empty table gives an
    empty result.
    """
    found = docs.select("doc_id", pieces_of(docs["text"], tokenizer, capacity).alias("pieces"))
    # Every text has a piece. A plain explode would filter out texts without one first, and so encode all texts twice.
    pieces = checkpointed(found.select("doc_id", F.posexplode_outer("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*"))
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    # Only the pieces' keys are sorted and numbered; their ids move once, to meet their places.
    order = ["length", "doc_id", "piece", "digest"]
    numbered = with_positions(checkpointed(pieces.select(*order, "row").repartitionByRange(*order).sortWithinPartitions(*order)), "position")

    def placed(batches):
        for batch in batches:
            sequence, offset = plan.place(batch["position"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"])

    kind = _kind(tokenizer)

    def opened(data: pa.Array) -> pa.Array:
        whole = b"".join(data.to_pylist())
        ends = np.cumsum([0, *pc.binary_length(data).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(whole, kind).astype(np.int32)))

    opened.__annotations__ = {"data": pa.Array, "return": pa.Array}
    places = numbered.select("row", "position").mapInArrow(placed, "row long, sequence_id long, offset long")
    return pieces.join(places, "row").select("doc_id", "piece", "start", "length", "digest", F.arrow_udf(opened, "array<int>")("data").alias("ids"),
                                             "sequence_id", "offset")
