"""Fact loads that find known trips in a table of keys instead of the fact.

The index is a table bucketed by trip key, with one partition for each load of the fact. A load
joins its batch with it bucket by bucket, so that the keys of the fact are never shuffled.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.delta import new_trips
from farebox.plans.loading import staged_batch, stored
from farebox.plans.warehouse import Warehouse
from farebox.schemas import FACT_PARTITIONS, FACT_STORED_SCHEMA
from farebox.sources import fs, ledger

#: Buckets of a new index. A key takes some 8 bytes: 16 buckets serve a billion trips, 1,000 buckets sixty times as many.
BUCKETS = 16


def index_table(spark: SparkSession, wh: Warehouse, buckets: int = BUCKETS) -> str:
    """The name of the warehouse's key table in this session, created where it is new."""
    path = wh.table("fact_keys")
    name = f"fact_keys_{zlib.crc32(path.encode()):08x}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} (code_trip BIGINT, load STRING) USING parquet PARTITIONED BY (load) "
                  f"CLUSTERED BY (code_trip) SORTED BY (code_trip) INTO {buckets} BUCKETS LOCATION '{path}'")
        if fs.exists(spark, path):
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def catch_up(spark: SparkSession, wh: Warehouse, buckets: int = BUCKETS) -> str:
    """Index the keys of all loads that the fact has and the index lacks; returns the table's name.

    Normally that is nothing, or the load just made. After a stop between the two writes, or for a
    fact that has never had an index, it brings both in step. Writing the keys of a load
    replaces what a stopped attempt left of them.
    """
    name = index_table(spark, wh, buckets)
    indexed = {row["load"] for row in spark.sql(f"SHOW PARTITIONS {name}").selectExpr("substring(partition, 6) AS load").collect()}
    by_load: dict[str, list[str]] = {}
    for folder in ledger.folders(spark, wh.fact):
        by_load.setdefault(folder.split("/")[0].removeprefix(f"{ledger.LOAD}="), []).append(folder)
    for load, folders in by_load.items():
        if load not in indexed:
            keys = ledger.read(spark, wh.fact, FACT_STORED_SCHEMA, folders).select("code_trip").distinct()
            keys.repartition(buckets, "code_trip").createOrReplaceTempView("_new_keys")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (load = '{load}') SELECT code_trip FROM _new_keys")
    return name


def load_by_index(spark: SparkSession, wh: Warehouse, load: str, start, end, buckets: int = BUCKETS) -> int:
    """Add the trips of staged months ``start``..``end`` whose keys the index lacks; returns their number."""
    known = spark.table(catch_up(spark, wh, buckets))
    if ledger.committed(spark, wh.fact, load):
        return 0
    added = ledger.write(stored(new_trips(staged_batch(spark, wh, start, end), known)), wh.fact, load, FACT_PARTITIONS)
    catch_up(spark, wh, buckets)
    return added


def read_index(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The keys of the fact, each once."""
    return spark.table(index_table(spark, wh)).select("code_trip")
