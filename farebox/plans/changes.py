"""Changes to a table of trips that go beyond adding new ones.

Each change replaces all rows of some trip keys by others. It rewrites only the partition
folders that hold one of these keys, and shows at once or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import month_start
from farebox.operators.conform import project_fact
from farebox.operators.delta import BROADCAST_KEYS, latest_in_place
from farebox.plans.loading import SOURCE, key_months, on_time, staged_batch, stored
from farebox.plans.staging import read_staging
from farebox.plans.warehouse import Warehouse
from farebox.schemas import FACT_PARTITIONS, FACT_STORED_SCHEMA, HISTORY_STORED_SCHEMA, ServiceSpec
from farebox.sources import ledger, tables

KEY = "code_trip"


def replace_keys(table: str, schema: T.StructType, load: str, keys: DataFrame, rows: DataFrame,
                 held: DataFrame | None = None, together: Column | None = None, broadcast_keys: int = BROADCAST_KEYS) -> int:
    """Put ``rows`` in place of all rows of ``table`` whose trip key is among ``keys``.

    ``keys``: fact-shaped rows; ``held``: the table's rows with these keys, if the caller has
    them. Only the folders that hold such a row are read whole and written again, as part of
    ``load``; there is at most one for each load, service and month. If at most ``broadcast_keys`` rows
    go, their keys are broadcast, so that those that stay are not shuffled. ``together`` is as in
    :func:`ledger.write`.
    Returns the rows written.
    """
    spark = keys.sparkSession
    held = rows_with_keys(spark, table, schema, keys) if held is None else held
    month = F.coalesce(F.col("pickup_month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    folder = F.concat(F.lit(f"{ledger.LOAD}="), ledger.LOAD, F.lit("/taxi_type="), "taxi_type", F.lit("/pickup_month="), month)
    found = held.groupBy(folder.alias("folder")).count().collect()
    touched = [row["folder"] for row in found]
    if touched:
        few = sum(row["count"] for row in found) <= broadcast_keys
        gone = F.broadcast(held.select(KEY).distinct()) if few else keys.select(KEY)
        stay = ledger.read(spark, table, schema, touched).join(gone, KEY, "left_anti").select(*schema.fieldNames(), *[ledger.LOAD] * few)
        rows = stay.unionByName(rows, allowMissingColumns=True)
        if few:  # those with a load still lie in its partitions
            there = F.col(ledger.LOAD).isNotNull()
            together = there if together is None else there | together
    return ledger.write(rows, table, load, FACT_PARTITIONS, touched, together)


def rows_with_keys(spark: SparkSession, table: str, schema: T.StructType, keys: DataFrame, broadcast_keys: int = 0) -> DataFrame:
    """The rows of ``table`` that share a trip key with ``keys``, from the partitions that can hold one.

    Up to ``broadcast_keys`` keys are broadcast, so that the table is not shuffled.
    """
    months = key_months(keys)
    wanted = F.broadcast(keys.select(KEY)) if months.rows <= broadcast_keys else keys.select(KEY)
    return ledger.read(spark, table, schema, months.among(ledger.folders(spark, table))).join(wanted, KEY, "left_semi")


def merge_months(spark: SparkSession, wh: Warehouse, table: str, load: str, start, end) -> int:
    """Merge staged source months into a table of trips, so that each key has its latest version.

    A key's rows of earlier months are replaced by all of its rows from the latest month. Merging
    an old month again does not bring back what later months have replaced.
    """
    if ledger.committed(spark, table, load):
        return 0
    batch, in_place = staged_batch(spark, wh, start, end), True
    if start != end:
        batch, in_place = latest_in_place(batch)
    batch = stored(batch)
    held = rows_with_keys(spark, table, FACT_STORED_SCHEMA, batch)
    newer = held.where(F.col("source_month") > F.make_date(*map(F.lit, (*end, 1))))
    if not newer.isEmpty():
        batch, held = batch.join(newer.select(KEY), KEY, "left_anti"), None
    return replace_keys(table, FACT_STORED_SCHEMA, load, batch, batch, held, on_time() if in_place else None)


def restate_month(spark: SparkSession, wh: Warehouse, spec: ServiceSpec, month: tuple[int, int], staged: DataFrame, load: str) -> int:
    """Let ``staged`` take the place of a source month, in staging and in an insert-only fact.

    Afterwards the fact is what loading all months in order with the new file would have given:
    each key has the rows of the earliest month that still holds it. Keys change hands only if
    the fact has them from the restated month, or if the new file has them. A restatement that
    was stopped can be repeated. ``staged`` must not read the month that it replaces.
    """
    if ledger.committed(spark, wh.fact, load):
        return 0
    year, number = month
    snapshot = tables.current_snapshot(spark, wh.staging(spec.name))
    staged.drop(*SOURCE).write.mode("overwrite").parquet(f"{snapshot}/src_year={year}/src_month={number}")
    months = read_staging(spark, wh.staging(spec.name), spec)
    shaped = stored(project_fact(months, spec, SOURCE))
    this = F.col("source_month") == F.make_date(F.lit(year), F.lit(number), F.lit(1))
    old = ledger.read(spark, wh.fact, FACT_STORED_SCHEMA).where(this & (F.col("taxi_type") == spec.label))
    keys = old.select(*FACT_STORED_SCHEMA.fieldNames()).unionByName(shaped.where(this))
    claims = shaped.join(keys.select(KEY), KEY, "left_semi")
    first = claims.groupBy(KEY).agg(F.min("source_month").alias("_first"))
    rows = claims.join(first, KEY).where("source_month = _first").drop("_first")
    return replace_keys(wh.fact, FACT_STORED_SCHEMA, load, keys, rows)


def add_versions(spark: SparkSession, table: str, load: str, batch: DataFrame) -> int:
    """Add the versions of trips that ``batch`` holds to a table of all versions.

    ``batch``: fact-shaped rows with their source months. A version is valid from its source month
    until the next one that holds the same key. Months may come in any order; rows of a month that
    the table already has are replaced.
    """
    if ledger.committed(spark, table, load):
        return 0
    batch = (batch.withColumns({"valid_from": F.make_date(*SOURCE, F.lit(1)), "pickup_month": month_start("pickup_datetime")})
                  .drop(*SOURCE))
    held = rows_with_keys(spark, table, HISTORY_STORED_SCHEMA, batch)
    months = F.broadcast(batch.select("taxi_type", "valid_from").distinct())  # one row for each service and month
    versions = held.drop("valid_to", "current", ledger.LOAD).join(months, ["taxi_type", "valid_from"], "left_anti").unionByName(batch)
    # A key has one row for each month here, however many trips share it.
    following = Window.partitionBy(KEY).orderBy("valid_from")
    spans = versions.select(KEY, "valid_from").distinct().withColumn("valid_to", F.lead("valid_from").over(following))
    rows = versions.join(spans, [KEY, "valid_from"]).withColumn("current", F.col("valid_to").isNull())
    return replace_keys(table, HISTORY_STORED_SCHEMA, load, batch, rows.select(*HISTORY_STORED_SCHEMA.fieldNames()), held)
