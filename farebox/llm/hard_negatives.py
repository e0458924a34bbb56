"""Hard negatives: rows of another label that score nearly as high as rows of the same one.

Vectors are dealt into blocks, and so are the anchors that look for them. Each pair of blocks meets
in one task, which packs its vectors into an R-tree, sort-tile-recursively. The box of a node bounds
every coordinate of its vectors, and so the inner product with an anchor from below and above. A
queue visits the node that promises most; a node is passed over if its interval misses all score
windows or lies below the worst result so far. Equal scores are never cut off.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import checkpointed

#: Vectors and anchors that meet in one task at most, on average.
BLOCK, ANCHORS = 16_384, 4_096
#: Vectors in a leaf, and nodes below a node.
LEAF, FAN = 256, 8
#: Components are compared as whole 256ths.
STEPS = 256


def tiles(vectors: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of ``vectors`` in groups of at most ``leaf`` that lie close together.

    Rows are sorted by one coordinate and cut into slabs, each slab by the next coordinate, and so
    on; coordinates that vary most come first.
    """
    axes = np.argsort(-vectors.std(0), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1:
            return [rows]
        left = max(len(axes) - depth, 1)
        slabs = max(2, int(np.ceil(leaves ** (1 / left)))) if left > 1 else leaves
        size = -(-leaves // slabs) * leaf
        rows = rows[np.argsort(vectors[rows, axes[min(depth, len(axes) - 1)]], kind="stable")]
        return [tile for at in range(0, len(rows), size) for tile in cut(rows[at:at + size], depth + 1)]

    return cut(np.arange(len(vectors)), 0)


class BoxTree:
    """An R-tree over whole-numbered vectors with ids and labels, for searches by inner product."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, leaf: int = LEAF, fan: int = FAN):
        groups = tiles(vectors, leaf)
        self.leaves = [(vectors[g], ids[g], labels[g]) for g in groups]
        low, high = [np.array([edge(vectors[g], 0) for g in groups]) for edge in (np.min, np.max)]
        self.children: list[range] = [range(0)] * len(groups)
        level = range(len(groups))
        while len(level) > 1:  # nodes above: their boxes hold those of up to ``fan`` neighbours
            up = [range(at, min(at + fan, level.stop)) for at in range(level.start, level.stop, fan)]
            low = np.concatenate([low, [low[c.start:c.stop].min(0) for c in up]])
            high = np.concatenate([high, [high[c.start:c.stop].max(0) for c in up]])
            level = range(level.stop, level.stop + len(up))
            self.children += up
        self.low, self.high = low, high

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest inner product that each anchor can have with each node's vectors."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray, windows: list[tuple[float, float]], k: int, allowed) -> list[list[tuple[int, int]]]:
        """For each window (from, to), the ``k`` best (-score, id) of allowed rows whose score lies in it.

        ``least`` and ``most``: the anchor's row of :meth:`bounds`; ``allowed(ids, labels)``: a mask.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        queue = [(-most[-1], len(most) - 1)]
        while queue:
            node = heappop(queue)[1]
            # A window is open to a node that reaches into it and is not strictly below its k-th result.
            open_to = [w for w, (start, end) in enumerate(windows) if least[node] <= end and most[node] >= start
                       and (len(found[w]) < k or most[node] >= -found[w][-1][0])]
            if not open_to:
                continue
            for child in self.children[node]:
                heappush(queue, (-most[child], child))
            if not self.children[node]:
                vectors, ids, labels = self.leaves[node]
                scores, mask = vectors @ anchor, allowed(ids, labels)
                for w in open_to:
                    start, end = windows[w]
                    if len(found[w]) == k:
                        start = max(start, -found[w][-1][0])
                    hits = np.flatnonzero(mask & (scores >= start) & (scores <= end))
                    if len(hits):
                        hits = hits[np.lexsort((ids[hits], -scores[hits]))[:k]]
                        found[w] = sorted(found[w] + [(-int(scores[i]), int(ids[i])) for i in hits])[:k]
        return found


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; missing components of shorter ones are zero."""
    lists = vectors.combine_chunks()
    ends = lists.offsets.to_numpy()
    sizes, values = np.diff(ends), lists.values.to_numpy()[ends[0]:ends[-1]]
    width = int(sizes.max(initial=1))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _met(anchors: DataFrame, rows: DataFrame, blocks: int, anchor_blocks: int, search, fields: str) -> DataFrame:
    """``search(anchors, tree)`` for every block of anchors and every block of rows.

    Each row goes to its block once for each block of anchors, and the other way round.
    """
    block = lambda n: (F.pmod(F.xxhash64("vec_id"), F.lit(n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_a", block(anchor_blocks)).withColumn("_b", every(blocks))
    rows = rows.select(*(F.col(c).alias(c) for c in rows.columns))  # both sides may come from one table
    right = rows.withColumn("_b", block(blocks)).withColumn("_a", every(anchor_blocks))

    def both(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if ours.num_rows and theirs.num_rows:
            seeds, vectors = _matrix(ours["vector"]), _matrix(theirs["vector"])
            width = max(seeds.shape[1], vectors.shape[1])
            seeds, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (seeds, vectors))
            tree = BoxTree(vectors, theirs["vec_id"].to_numpy(), theirs["label"].to_numpy())
            found = list(search(ours, seeds, tree))
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names)

    names = [field.split()[0] for field in fields.split(", ")]
    return left.groupBy("_a", "_b").cogroup(right.groupBy("_a", "_b")).applyInArrow(both, fields)


def _best(found: DataFrame, key: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(table: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        block: int = BLOCK, anchor_block: int = ANCHORS) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels
    whose score is between ``low`` and ``high`` percent of the positive's.

    ``table``: vec_id, label, embedding; ``is_anchor``: a condition on it. Components are rounded down to
    256ths and scores are inner products of these, exact up to 2^53. Higher scores come first, then
    smaller ids. Rows with a null id or label, or a vector that is null or holds anything but finite
    numbers, take no part; a shorter vector is filled up with zeros. Repeated rows count each for
    itself, but an anchor's id stands for one anchor, and rows with its id are not compared with it.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    rows = usable.select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"))
    rows = checkpointed(rows)
    # Of anchors that share an id, the one with the smallest label and vector stays.
    anchors = (rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*"))
    counted = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    shape = -(-counted["rows"] // block) or 1, -(-counted["anchors"] // anchor_block) or 1
    rows = rows.drop("anchor")

    def same_label(ours, seeds, tree):
        least, most = tree.bounds(seeds)
        for n, (own, label) in enumerate(zip(ours["vec_id"].to_pylist(), ours["label"].to_pylist())):
            best, = tree.search(seeds[n], least[n], most[n], [(-np.inf, np.inf)], positives, lambda ids, labels: (labels == label) & (ids != own))
            yield from ((own, -score, found) for score, found in best)

    near = checkpointed(_best(_met(anchors, rows, *shape, same_label, "anchor_id long, score long, found_id long"), ["anchor_id"], positives))

    def other_labels(ours, seeds, tree):
        least, most = tree.bounds(seeds)
        columns = (ours[c].to_pylist() for c in ("vec_id", "label", "wanted"))
        for n, (own, label, wanted) in enumerate(zip(*columns)):
            windows = [(-(-low * w["score"] // 100), high * w["score"] // 100) for w in wanted]
            best = tree.search(seeds[n], least[n], most[n], windows, negatives, lambda ids, labels: labels != label)
            yield from ((own, w["found_id"], w["rank"], w["score"], -score, found) for w, hits in zip(wanted, best) for score, found in hits)

    wanted = near.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score", "rank")).alias("wanted"))
    seekers = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _met(seekers, rows, *shape, other_labels, "anchor_id long, positive_id long, place long, positive_score long, score long, found_id long")
    return _best(found, ["anchor_id", "place"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
