"""Insert-only fact loads.

A load unions both staging tables in the fact shape and appends the rows whose
trip key the fact does not hold yet. It looks for known keys only in the pickup months
that can hold them. Loads are named, and the fact records which of them (and which months
of month-by-month loads) it holds, so a restarted plan skips finished work.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import month_start
from farebox.operators.conform import project_fact, union_services
from farebox.operators.delta import BROADCAST_KEYS, new_trips
from farebox.plans.staging import read_staging
from farebox.plans.warehouse import Warehouse
from farebox.schemas import FACT_PARTITIONS, FACT_SCHEMA, FACT_STORED_SCHEMA, GREEN, INT, YELLOW
from farebox.sources import fs, ledger, tables

SOURCE = ("src_year", "src_month")


def production_delta(green: DataFrame, yellow: DataFrame, existing: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Both staging frames in the fact shape, minus rows whose key ``existing`` holds."""
    batch = union_services(project_fact(green, GREEN, keep), project_fact(yellow, YELLOW, keep),
                           keep=keep)
    return new_trips(batch, existing)


def on_time() -> Column:
    """Whether a stored row is of the month that its file is for, as nearly all are. Staging holds these together."""
    return F.col("pickup_month").eqNullSafe(F.col("source_month"))


def stored(rows: DataFrame) -> DataFrame:
    """Fact-shaped rows with their source columns, as the fact table stores them."""
    return (rows.withColumns({"source_month": F.make_date(*SOURCE, F.lit(1)), "pickup_month": month_start("pickup_datetime")})
                .select(*FACT_STORED_SCHEMA.fieldNames()))


_PARTITION = re.compile(r"taxi_type=([^/]+)/pickup_month=([^/]+)$")


@dataclass(frozen=True)
class KeyMonths:
    """How many rows a batch has, and the (service, pickup month) partitions that can hold their keys."""

    rows: int
    partitions: frozenset[tuple[str, str]]

    def among(self, folders: list[str]) -> list[str]:
        """Those of the fact's partition folders that can hold a key of the batch."""
        return [f for f in folders if (m := _PARTITION.search(f)) and m.groups() in self.partitions]


def key_months(batch: DataFrame) -> KeyMonths:
    """Where the keys of fact-shaped rows can occur.

    The trip key skips NULLs. A trip with pickup X therefore shares its key with one without a
    pickup whose dropoff is X. So the key of a row can occur in its own pickup month, among rows
    without a pickup, and, if it has no pickup itself, in the month of its dropoff. Only the
    distinct months are brought together, of which the calendar has few.
    """
    day = lambda ts: F.coalesce(month_start(ts).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    dropoff = F.when(F.col("pickup_datetime").isNull(), day("dropoff_datetime"))
    found = batch.groupBy("taxi_type", day("pickup_datetime").alias("pickup"), dropoff.alias("dropoff")).count().collect()
    months = {(r["taxi_type"], month) for r in found
              for month in (r["pickup"], r["dropoff"], "__HIVE_DEFAULT_PARTITION__") if month}
    return KeyMonths(sum(r["count"] for r in found), frozenset(months))


def _in_range(start: tuple[int, int], end: tuple[int, int]):
    ym = F.col("src_year") * 100 + F.col("src_month")
    return ym.between(start[0] * 100 + start[1], end[0] * 100 + end[1])


def staged_range(spark: SparkSession, wh: Warehouse, start, end) -> tuple[DataFrame, DataFrame]:
    """Both staging tables restricted to source months ``start``..``end`` (partition-pruned)."""
    g = read_staging(spark, wh.staging("green"), GREEN).where(_in_range(start, end))
    y = read_staging(spark, wh.staging("yellow"), YELLOW).where(_in_range(start, end))
    return g, y


def _month_of(folder: str) -> tuple[int, ...]:
    """Year and month of a folder such as ``src_year=2022/src_month=10``."""
    return tuple(int(part.split("=")[1]) for part in folder.split("/"))


@dataclass
class LoadResult:
    load_id: str
    appended: int = 0
    skipped: bool = False
    finished: bool = True
    units_done: list[str] = field(default_factory=list)


def staged_batch(spark: SparkSession, wh: Warehouse, start, end) -> DataFrame:
    """Staged source months ``start``..``end`` of both services in the fact shape, with source columns."""
    green, yellow = staged_range(spark, wh, start, end)
    return union_services(project_fact(green, GREEN, SOURCE), project_fact(yellow, YELLOW, SOURCE), keep=SOURCE)


def unknown_trips(spark: SparkSession, wh: Warehouse, batch: DataFrame, ignore: str | None = None,
                  broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Rows of ``batch`` whose key the fact does not hold, read from as few partitions as possible.

    ``ignore``: loads whose names begin with this do not count as part of the fact.
    """
    months = key_months(batch)
    folders = months.among(ledger.folders(spark, wh.fact))
    if ignore is not None:
        folders = [f for f in folders if not f.startswith(f"{ledger.LOAD}={ignore}")]
    if not folders:
        return batch
    if months.rows > broadcast_keys:
        return _unknown_by_file(spark, wh, batch, folders, broadcast_keys)
    return new_trips(batch, ledger.read(spark, wh.fact, FACT_STORED_SCHEMA, folders), batch_rows=months.rows)


def _unknown_by_file(spark: SparkSession, wh: Warehouse, batch: DataFrame, folders: list[str], broadcast_keys: int) -> DataFrame:
    """:func:`unknown_trips` for a large batch, whose rows stay where they are while keys alone are compared.

    Source months that the fact knows whole, or not at all, need no further look. In the others
    the known keys are mostly the few trips that were sent again, and so are broadcast. If they
    are more than ``broadcast_keys``, the rows of these months are shuffled.
    """
    file = F.col("src_year") * 100 + F.col("src_month")
    known = ledger.read(spark, wh.fact, FACT_STORED_SCHEMA, folders).select("code_trip")
    marked = known.distinct().withColumn("_known", F.lit(1)).hint("merge")
    counts = (batch.select("code_trip", file.alias("_file")).join(marked, "code_trip", "left")
              .groupBy("_file").agg(F.count(F.lit(1)).alias("rows"), F.count("_known").alias("known")).collect())
    new = [r["_file"] for r in counts if r["known"] == 0]
    partly = {r["_file"]: r["known"] for r in counts if 0 < r["known"] < r["rows"]}
    if not partly:
        return batch.where(file.isin(new))
    mixed = batch.where(file.isin(*partly))
    known = ledger.read(spark, wh.fact, FACT_STORED_SCHEMA, key_months(mixed).among(folders)).select("code_trip").hint("merge")
    if sum(partly.values()) > broadcast_keys:
        return batch.where(file.isin(new)).unionByName(mixed.join(known, "code_trip", "left_anti"))
    again = mixed.select("code_trip").join(known, "code_trip", "left_semi").distinct()
    return batch.where(file.isin(*new, *partly)).join(F.broadcast(again), "code_trip", "left_anti")


def load_fact(spark: SparkSession, wh: Warehouse, load_id: str, start, end,
              mode: str = "append", by_month: bool = False,
              max_units: int | None = None) -> LoadResult:
    """Load staged source months ``start``..``end`` into the fact.

    ``mode='append'``: append the rows whose key is absent from the fact before this
    load (every batch row sharing such a key is appended); reloading adds nothing.
    ``mode='replace'``: replace the fact with exactly those rows, which is what
    materialising the delta query as a full table does.

    ``by_month=True`` first writes the delta to the load's own folder, then appends
    it one source month at a time; ``max_units`` stops after that many months, and a
    later call resumes where it stopped.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    if not by_month:
        if ledger.committed(spark, wh.fact, load_id):
            return LoadResult(load_id, skipped=True)
        delta = unknown_trips(spark, wh, staged_batch(spark, wh, start, end))
        replaced = ledger.folders(spark, wh.fact) if mode == "replace" else ()
        return LoadResult(load_id, ledger.write(stored(delta), wh.fact, load_id, FACT_PARTITIONS, replaced, on_time()))

    pending = f"{wh.loads}/{load_id}"
    if not tables.table_exists(spark, pending):
        tables.replace_table(unknown_trips(spark, wh, staged_batch(spark, wh, start, end)), pending, partition_by=SOURCE, rebalance=False)
    snap = tables.current_snapshot(spark, pending)
    done = ledger.loads(spark, wh.fact)
    schema = T.StructType([*FACT_SCHEMA.fields, *(T.StructField(c, INT) for c in SOURCE)])
    result = LoadResult(load_id, finished=False)
    for unit in sorted((u for u in fs.leaf_dirs(spark, snap) if u), key=_month_of):
        name = "{}.{}-{:02d}".format(load_id, *_month_of(unit))
        if name in done:
            continue
        if max_units is not None and len(result.units_done) >= max_units:
            return result
        rows = spark.read.schema(schema).option("basePath", snap).parquet(f"{snap}/{unit}")
        result.appended += ledger.write(stored(rows), wh.fact, name, FACT_PARTITIONS, together=on_time())
        result.units_done.append(unit)
    result.finished, result.skipped = True, not result.units_done
    return result


@dataclass(frozen=True)
class Batch:
    """A named load of source months ``start``..``end`` (inclusive)."""

    load_id: str
    start: tuple[int, int]
    end: tuple[int, int]


def run_loads(spark: SparkSession, wh: Warehouse, batches: list[Batch], mode: str = "append",
              by_month: bool = False, max_units: int | None = None) -> list[LoadResult]:
    """Run loads in order; finished loads are skipped, an unfinished one resumes.

    With ``max_units`` the whole plan stops after that many appended months.
    """
    results = []
    budget = max_units
    for b in batches:
        r = load_fact(spark, wh, b.load_id, b.start, b.end, mode, by_month, budget)
        results.append(r)
        if budget is not None:
            budget -= len(r.units_done)
        if not r.finished:
            break
    return results
