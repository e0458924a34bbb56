"""Streaming insert-only fact load: each arriving staged file appends its new keys."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.conform import project_fact
from farebox.plans.loading import SOURCE, on_time, stored, unknown_trips
from farebox.plans.warehouse import Warehouse
from farebox.schemas import FACT_PARTITIONS, SERVICES
from farebox.sources import ledger


def _load_batch(wh: Warehouse, stream: str):
    def load(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        units = sorted((r["src_year"], r["src_month"], r["taxi_type"])
                       for r in rows.select("src_year", "src_month", "taxi_type").distinct().collect())
        # green before yellow within a month; a batch holds at most a few files' units
        for year, month, tag in sorted(units, key=lambda u: (u[0], u[1], u[2] != "green")):
            name = f"{stream}-{year}-{month:02d}-{tag}."
            if ledger.committed(spark, wh.fact, f"{name}{batch_id}"):
                continue
            unit = rows.where((F.col("src_year") == year) & (F.col("src_month") == month)
                              & (F.col("taxi_type") == tag))
            # Keys that earlier files of the same month brought don't count as seen.
            delta = unknown_trips(spark, wh, project_fact(unit, SERVICES[tag], SOURCE), ignore=name)
            ledger.write(stored(delta), wh.fact, f"{name}{batch_id}", FACT_PARTITIONS, together=on_time())

    def run(batch: DataFrame, batch_id: int) -> None:
        # One task often reads a whole file, and a load passes over the rows several times. So the
        # file is read once, and its rows are dealt to all tasks.
        rows = batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, "code_trip").persist()
        try:
            load(rows, batch_id)
        finally:
            rows.unpersist()
    return run


def start_fact_load(spark: SparkSession, staged_root: str, staged_schema: T.StructType, wh: Warehouse,
                    checkpoint: str, max_files: int = 1) -> StreamingQuery:
    """Append each arriving staged file's rows whose key the fact has not seen.

    Within a micro-batch, (source month, service) units are loaded in order, each
    against the keys that other units have loaded; rows sharing a new key in one unit
    all load, in however many files they arrive. What a micro-batch appends is a load of
    its own in the fact, named after the stream's checkpoint and the batch's number, so a
    replay after a restart adds nothing twice.
    """
    source = (spark.readStream.schema(staged_schema).option("maxFilesPerTrigger", max_files)
              .parquet(staged_root))
    return (source.writeStream.foreachBatch(_load_batch(wh, f"stream{zlib.crc32(checkpoint.encode()):08x}"))
            .option("checkpointLocation", f"{checkpoint}/stream")
            .trigger(availableNow=True)
            .start())
