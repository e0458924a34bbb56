"""Hourly pickups per borough kept current as staged files stream in."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.sources import tables
from farebox.sources.dimensions import ZONE_BROADCAST_ROWS, bounded_broadcast

#: Partitions of the state. It has a row for each hour (and borough), however many trips there are,
#: and every partition writes files of its own in each micro-batch.
STATE_PARTITIONS = 4


@contextmanager
def _small_state(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in few partitions; the session's setting stays as it was."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def staged_stream(spark: SparkSession, staged_root: str, schema: T.StructType, max_files: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(staged_root)


def _with_borough(rows: DataFrame, zones: DataFrame) -> DataFrame:
    lk = bounded_broadcast(zones.select(F.col("LocationID").cast("int").alias("__loc"),
                                        F.col("Borough").alias("pickup_borough")), ZONE_BROADCAST_ROWS)
    return rows.join(lk, F.col("PULocationID") == F.col("__loc"), "left").drop("__loc")


def start_hourly_pickups(spark: SparkSession, staged_root: str, schema: T.StructType, zones: DataFrame,
                         table: str, checkpoint: str, max_files: int = 1) -> StreamingQuery:
    """Trips and revenue per (pickup hour, pickup borough), with no lateness cut-off.

    Runs in complete mode: state holds one row per hour and borough (bounded by
    the calendar and the zone table), and each micro-batch replaces ``table``
    with the current totals, so late rows still count.
    """
    rows = _with_borough(staged_stream(spark, staged_root, schema, max_files)
                         .where(F.col("pickup_datetime").isNotNull()), zones)
    agg = (rows.groupBy(F.window("pickup_datetime", "1 hour").start.alias("window_start"), "pickup_borough")
               .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.replace_table(batch, table)

    with _small_state(spark):
        return (agg.writeStream.outputMode("complete").foreachBatch(publish)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_windowed_counts(spark: SparkSession, staged_root: str, schema: T.StructType, sink: str,
                          checkpoint: str, lateness: str = "35 days", max_files: int = 1) -> StreamingQuery:
    """Hourly pickup counts with a watermark: rows older than ``lateness`` behind the newest
    pickup seen are dropped, and each hour is written once, when the watermark passes it.

    A month arrives in any number of files in any order, and the first of them may hold its
    last pickup; the default ``lateness`` therefore spans a month. The query's progress
    counts the dropped rows (``numRowsDroppedByWatermark``). The hours of the last ``lateness``
    stay open for more rows; after the last file, ``end_input`` closes them.

    A pickup after the end of its file's month (plus a day) is a clock error, not a
    future trip; such rows are left out so they cannot push the watermark ahead.
    """
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    bound = F.date_add(F.add_months(F.make_date(F.col("src_year"), F.col("src_month"), F.lit(1)), 1), 1)
    rows = (staged_stream(spark, staged_root, schema, max_files)
            .where(F.col("pickup_datetime").isNotNull())
            .where(F.col("pickup_datetime") < bound.cast("timestamp_ntz")))
    # Watermarks need instants: read the zone-less pickup as UTC, and turn window bounds back.
    rows = rows.withColumn("__event", F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("pickup_datetime"))
                           .cast("timestamp"))

    def wall(c):
        return F.convert_timezone(F.lit(tz), F.lit("UTC"), c.cast("timestamp_ntz"))
    agg = (rows.withWatermark("__event", lateness)
               .groupBy(F.window("__event", "1 hour"))
               .agg(F.count(F.lit(1)).alias("pickups"))
               .select(wall(F.col("window.start")).alias("window_start"),
                       wall(F.col("window.end")).alias("window_end"), "pickups"))
    with _small_state(spark):
        return (agg.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))


def end_input(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Write to ``folder``, a new one among the staged files, the row that ends a stream's input.

    Its pickup lies beyond all trips. The next run of ``start_windowed_counts`` moves the
    watermark there and so writes every open hour; trips staged later are dropped.
    """
    last = {"pickup_datetime": F.lit("9999-01-01").cast("timestamp_ntz"), "src_year": F.lit(9999), "src_month": F.lit(1)}
    row = spark.range(1).select(*(last.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))
    tables.write_folder(row, folder, mode="errorifexists", max_files=1)
