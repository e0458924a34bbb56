"""Partitioned tables that grow, and change, one partition folder at a time.

Every write has a name and a folder of its own: ``load=2022-05/taxi_type=Green/pickup_month=2022-05-01``.
It counts only once a commit record lists the folders that make up the table from then on.
Readers therefore see a write whole or not at all, a write that was stopped is simply repeated,
and nothing is moved, deleted or written twice. One writer per table at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources import fs
from farebox.sources.tables import observed

#: The partition column that holds the name of the write.
LOAD = "load"

_RECORD = re.compile(r"^(\d{8})-(.+)$")
_NAME = re.compile(r"^[\w.-]+$")
_END = "end"


def _records(spark: SparkSession, table: str) -> list[tuple[int, str, list[str]]]:
    """(number, load, path) of the commit records in order, without incomplete ones at the end."""
    names = [m for n in fs.list_names(spark, f"{table}/_commits") if (m := _RECORD.match(n))]
    return sorted((int(m[1]), m[2], f"{table}/_commits/{m[0]}") for m in names)


def _last(spark: SparkSession, table: str) -> tuple[int, list[str], list[str]]:
    """The newest record's number, the loads up to it, and the folders it lists."""
    records = _records(spark, table)
    for at in range(len(records) - 1, -1, -1):
        lines = fs.read_text(spark, records[at][2]).split("\n")
        if lines[-1] == _END:
            return records[at][0], [load for _, load, _ in records[:at + 1]], lines[:-1]
    return 0, [], []


def folders(spark: SparkSession, table: str) -> list[str]:
    """The partition folders that make up the table now."""
    return _last(spark, table)[2]


def loads(spark: SparkSession, table: str) -> list[str]:
    """The names of all writes so far, in order."""
    return _last(spark, table)[1]


def committed(spark: SparkSession, table: str, load: str) -> bool:
    """Whether the write named ``load`` is part of the table's history."""
    return load in loads(spark, table)


def read(spark: SparkSession, table: str, schema: T.StructType, only: Collection[str] | None = None) -> DataFrame:
    """The table's rows with the columns of ``schema`` and ``load``; an absent table is empty.

    ``only``: the partition folders to read. Filters on partition columns prune as usual.
    """
    full = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    paths = [f"{table}/{f}" for f in (folders(spark, table) if only is None else sorted(only))]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(*paths).select(*full.fieldNames())


def write(df: DataFrame, table: str, load: str, partition_by: Sequence[str], replaces: Collection[str] = (),
          together: Column | None = None) -> int:
    """Add the rows of ``df`` to the table as ``load``, in place of the folders ``replaces``.

    Rows are brought together by partition first, but for those that lie ``together`` already.
    Rows that :func:`read` gave may keep their column ``load``, which is not written.
    Returns the number of rows written. A load that is already committed is left alone (0 rows);
    one that was stopped on its way is written anew.
    """
    spark = df.sparkSession
    if not _NAME.match(load):
        raise ValueError(f"not a name for a load: {load!r}")
    number, earlier, live = _last(spark, table)
    if load in earlier:
        return 0
    seen = Observation(f"write_{load}")
    rows = df if together is None else df.where(~together)
    rows = rows.hint("rebalance", *partition_by)
    if together is not None:
        rows = rows.unionByName(df.where(together))
    rows.drop(LOAD).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/{LOAD}={load}")
    new = [f"{LOAD}={load}/{folder}" for folder in fs.leaf_dirs(spark, f"{table}/{LOAD}={load}") if folder]
    kept = [folder for folder in live if folder not in set(replaces)]
    fs.write_text(spark, f"{table}/_commits/{number + 1:08d}-{load}", "\n".join([*kept, *new, _END]))
    return observed(seen) if new else 0
