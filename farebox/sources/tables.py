"""Warehouse tables stored as Parquet snapshots under one directory per table.

A table directory holds ``snapshot-000001``, ``snapshot-000002``, ...; readers use the
newest snapshot that carries the job-commit marker ``_SUCCESS``. Replacing a table
writes a complete new snapshot first, so a replace is atomic for readers, a query
may replace the table it reads, and nothing is ever deleted. Appends add files to
the current snapshot. One writer per table at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.sources import fs

_SNAP = re.compile(r"^snapshot-(\d{6,})$")


def _versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(m.group(1)) for n in fs.list_names(spark, table) if (m := _SNAP.match(n)))


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed snapshot, or None for an absent table."""
    for v in reversed(_versions(spark, table)):
        path = f"{table}/snapshot-{v:06d}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def table_exists(spark: SparkSession, table: str) -> bool:
    return current_snapshot(spark, table) is not None


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Scan a table with its declared schema; an absent table reads as empty."""
    snap = current_snapshot(spark, table)
    if snap is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snap).select(*schema.fieldNames())


def _writer(df: DataFrame, partition_by: Sequence[str] | None, rebalance: bool):
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
                  rebalance: bool = True) -> str:
    """Create or replace ``table`` with the rows of ``df``; returns the new snapshot path.

    The new snapshot becomes visible only when its write commits, so ``df`` may read
    ``table`` itself.
    """
    spark = df.sparkSession
    versions = _versions(spark, table)
    path = f"{table}/snapshot-{(versions[-1] if versions else 0) + 1:06d}"
    _writer(df, partition_by, rebalance).mode("errorifexists").save(path)
    return path


def append_table(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
                 rebalance: bool = True) -> str:
    """Append the rows of ``df`` to the current snapshot (creating the table if absent)."""
    spark = df.sparkSession
    snap = current_snapshot(spark, table)
    if snap is None:
        return replace_table(df, table, partition_by, rebalance)
    _writer(df, partition_by, rebalance).mode("append").save(snap)
    return snap


def truncate_table(spark: SparkSession, table: str, schema: T.StructType,
                   partition_by: Sequence[str] | None = None) -> str:
    """Remove all rows of ``table`` while keeping its declared schema."""
    return replace_table(spark.createDataFrame([], schema), table, partition_by, rebalance=False)


def write_folder(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                 mode: str = "append", max_files: int | None = None) -> None:
    """Write plain Parquet to a folder (no snapshots), optionally capping the file count.

    ``max_files`` uses ``coalesce``: it narrows the final stage without a shuffle and
    leaves every row unchanged.
    """
    if max_files is not None:
        df = df.coalesce(max_files)
    w = df.write.format("parquet").mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def observed(obs, name: str = "rows") -> int:
    """A count collected by ``DataFrame.observe`` during a write.

    When adaptive execution proves the written plan empty it removes the observed
    node, and the metrics arrive empty; that write wrote zero rows.
    """
    return int(obs.get.get(name) or 0)
