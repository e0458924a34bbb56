"""Key-based deltas: the insert-only anti-join and the latest-version merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys of a batch of up to this many rows are broadcast (some 50 MB); larger batches are shuffled.
BROADCAST_KEYS = 1_000_000


def new_trips(batch: DataFrame, existing: DataFrame, key: str = "code_trip",
              broadcast_keys: int = BROADCAST_KEYS, batch_rows: int | None = None) -> DataFrame:
    """Batch rows whose key occurs nowhere in ``existing`` (a ``NOT EXISTS`` on the key).

    Every batch row sharing a new key is kept; duplicates inside the batch are not
    removed. Only the key column of ``existing`` is read.

    A batch of at most ``broadcast_keys`` rows has its keys broadcast into a semi-join
    over the existing keys, so the large side is scanned once and never shuffled; the
    matching keys (at most the batch's) are then broadcast back into the anti-join.
    Beyond that a plain anti-join shuffles both sides on the key, with adaptive skew
    handling. ``batch_rows``: the batch's size, if known; it is counted otherwise.
    """
    existing_keys = existing.select(key)
    if (batch.count() if batch_rows is None else batch_rows) <= broadcast_keys:
        hits = existing_keys.join(F.broadcast(batch.select(key)), key, "left_semi").distinct()
        return batch.join(F.broadcast(hits), key, "left_anti")
    return batch.join(existing_keys, key, "left_anti")


def latest_by_key(rows: DataFrame, key: str = "code_trip",
                  order_cols: tuple[str, ...] = ("src_year", "src_month"),
                  prefer: str | None = None) -> DataFrame:
    """Per key, the rows of its latest source month (all of them when several).

    ``prefer`` names a 0/1 column: among rows of the same latest month, rows with
    1 win over rows with 0 (a reloaded month replaces what is stored for it).
    The per-key maximum comes from a partially aggregated group-by, so a hot key
    never travels whole to one task; the join back is a regular, skew-split join.
    """
    order = F.col(order_cols[0]) * F.lit(100) + F.col(order_cols[1])
    if prefer:
        order = order * F.lit(2) + F.col(prefer)
    tagged = rows.withColumn("__order", order)
    best = tagged.groupBy(key).agg(F.max("__order").alias("__best"))
    return (tagged.join(best, [key], "inner")
                  .where(F.col("__order") == F.col("__best"))
                  .drop("__order", "__best"))


def latest_in_place(rows: DataFrame, key: str = "code_trip", order_cols: tuple[str, ...] = ("src_year", "src_month"),
                    broadcast_keys: int = BROADCAST_KEYS) -> tuple[DataFrame, bool]:
    """:func:`latest_by_key` for rows of which few have been replaced, and whether the rows stay where they are.

    Only keys are shuffled, once, to find those with several source months. Up to ``broadcast_keys`` of
    them are broadcast; if there are more, all rows are shuffled.
    """
    order = F.col(order_cols[0]) * F.lit(100) + F.col(order_cols[1])
    months = rows.select(key, order.alias("__order")).groupBy(key).agg(F.min("__order").alias("__first"), F.max("__order").alias("__last"))
    again = months.where("__first < __last").select(key, "__last").checkpoint()
    if again.count() > broadcast_keys:
        return latest_by_key(rows, key, order_cols), False
    latest = rows.join(F.broadcast(again), key, "left").where(F.col("__last").isNull() | (order == F.col("__last")))
    return latest.select(*rows.columns), True


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "code_trip") -> DataFrame:
    """Merge a batch into a keyed table so each key keeps its latest source month.

    Rows of a key from an older month are replaced; reloading a month that is
    already stored replaces its rows with the reloaded ones, so nothing doubles.
    Both inputs carry ``src_year`` and ``src_month``.
    """
    both = (current.withColumn("__from_batch", F.lit(0))
                   .unionByName(batch.withColumn("__from_batch", F.lit(1))))
    return latest_by_key(both, key, prefer="__from_batch").drop("__from_batch")
