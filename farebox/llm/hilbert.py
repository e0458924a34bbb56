"""Shards along a Hilbert curve through several columns of metadata.

Each column is cut into equally full steps; the curve visits the grid of steps so that
neighbours on it are neighbours in all columns at once. Rows are sorted by their place on the
curve and cut into runs of equal size. A reader that filters on any of the columns can then
skip most files by their minimum and maximum, not only on the first sort column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import checkpointed, with_positions

BITS = 4


def curve_index(cell: tuple[int, ...], bits: int = BITS) -> int:
    """The place of a grid cell on the Hilbert curve, one coordinate of ``bits`` bits for each column.

    From the highest bit down, coordinates are mirrored and swapped into the frame of the
    part of the curve that holds the cell; the Gray code of what results is its place.
    """
    at, top = list(cell), 1 << bits - 1
    bit = top
    while bit > 1:
        low = bit - 1
        for i, value in enumerate(at):
            if value & bit:
                at[0] ^= low
            else:
                swap = (at[0] ^ value) & low
                at[0] ^= swap
                at[i] ^= swap
        bit >>= 1
    for i in range(1, len(at)):
        at[i] ^= at[i - 1]
    flip, bit = 0, top
    while bit > 1:
        if at[-1] & bit:
            flip ^= bit - 1
        bit >>= 1
    index = 0
    for b in reversed(range(bits)):
        for value in at:
            index = index << 1 | (value ^ flip) >> b & 1
    return index


def _steps(df: DataFrame, dimensions: list[Column], bits: int) -> list[Column]:
    """Each dimension as a number from 0 to 2**bits - 1, by its approximate quantiles; null is 0."""
    parts = 1 << bits
    shares = F.lit([i / parts for i in range(1, parts)])
    bounds = df.agg(*(F.percentile_approx(d, shares, 1000).alias(f"d{i}") for i, d in enumerate(dimensions))).first()
    return [sum((F.when(d >= bound, 1).otherwise(0) for bound in sorted(set(found or []))), F.lit(0))
            for d, found in zip(dimensions, bounds)]


def shard_by_curve(df: DataFrame, dimensions: list[Column], shards: int, tie: list[str], bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot`` to the rows of ``df``, in the order of the curve.

    Shards differ by one row at most, and slots count from 0 in each. ``dimensions`` are
    numeric columns; ``tie`` orders rows of the same cell, so that one hot cell is cut like
    any other run. Nulls lie in the first step. ``df`` should hold keys and metadata only:
    it is written and sorted once.
    """
    spark = df.sparkSession
    rows = checkpointed(df.select(*df.columns, *(d.cast("double").alias(f"_d{i}") for i, d in enumerate(dimensions))))
    names = [f"_d{i}" for i in range(len(dimensions))]
    cell = F.lit(0)
    for step in _steps(rows, [F.col(n) for n in names], bits):
        cell = F.shiftleft(cell, bits) + step
    side = (1 << bits) - 1
    curve = spark.createDataFrame(
        [(c, curve_index(tuple(c >> bits * i & side for i in reversed(range(len(names)))), bits))
         for c in range(1 << bits * len(names))], "_cell int, _curve int")
    placed = rows.withColumn("_cell", cell.cast("int")).join(F.broadcast(curve), "_cell").drop("_cell", *names)
    order = ["_curve", *tie]
    sorted_rows = checkpointed(placed.repartitionByRange(*order).sortWithinPartitions(*order))
    total = F.lit(sorted_rows.count())
    shard = F.expr("_position * _shards div _total")
    first = F.expr("(shard * _total + _shards - 1) div _shards")
    return (with_positions(sorted_rows, "_position").withColumns({"_total": total, "_shards": F.lit(shards).cast("long")})
            .withColumn("shard", shard).withColumn("slot", F.col("_position") - first)
            .withColumn("shard", F.col("shard").cast("int")).drop("_curve", "_position", "_total", "_shards"))
