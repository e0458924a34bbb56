"""End-to-end runs: dimensions, one service-year, and multi-run backfills."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.plans.concurrent import run_all
from farebox.plans.loading import Batch, load_fact, run_loads
from farebox.plans.staging import stage_service, truncate_staging
from farebox.plans.warehouse import Sources, Warehouse
from farebox.schemas import GREEN, YELLOW, ZONE_SCHEMA, service_spec
from farebox.sources import dimensions as dims
from farebox.sources import tables

DIMENSIONS = ("vendor", "payment", "rate_code", "store_fwd_flag", "location")


def build_dimensions(spark: SparkSession, wh: Warehouse, zones: DataFrame) -> DataFrame:
    """Write the five dimension tables, replacing old ones; return (dimension, rows).

    The zone table is read with the declared zone schema. Row counts are observed
    while each table is written.
    """
    frames = {
        "vendor": dims.dim_vendor(spark),
        "payment": dims.dim_payment(spark),
        "rate_code": dims.dim_rate_code(spark),
        "store_fwd_flag": dims.dim_store_fwd_flag(spark),
        "location": dims.dim_location(zones),
    }
    def write(name):
        def task():
            obs = Observation(f"dim_{name}")
            df = frames[name].observe(obs, F.count(F.lit(1)).alias("rows"))
            tables.replace_table(df.coalesce(1), wh.dim(name))
            return tables.observed(obs)
        return task

    counts = run_all({name: write(name) for name in DIMENSIONS}, max_workers=len(DIMENSIONS))
    return spark.createDataFrame([(n, counts[n]) for n in DIMENSIONS], "dimension string, rows bigint")


def read_dimension(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    schemas = {
        "vendor": "VendorID bigint, vendor_name string",
        "payment": "payment_type bigint, payment_desc string",
        "rate_code": "ratecodeid bigint, rateid_desc string",
        "store_fwd_flag": "payment_type string, payment_desc string",
    }
    schema = ZONE_SCHEMA if name == "location" else spark.createDataFrame([], schemas[name]).schema
    return tables.read_table(spark, wh.dim(name), schema)


@dataclass
class RunResult:
    service: str
    year: int
    report: DataFrame
    appended: int


def run_service_year(spark: SparkSession, wh: Warehouse, src: Sources, service: str,
                     year: int) -> RunResult:
    """One run: validate the service, truncate its staging, stage the year and rebuild the
    dimensions (concurrently), then append the delta of both current staging tables to the fact.

    An unknown service raises ``ValueError`` before anything is written. The run's
    per-month report is appended to the ``load_reports`` table.
    """
    spec = service_spec(service)
    table = wh.staging(spec.name)
    truncate_staging(spark, table, spec)
    done = run_all({
        "stage": lambda: stage_service(src.feed(spec), src.manifest, spec, [year], table),
        "dimensions": lambda: build_dimensions(spark, wh, src.zones),
    })
    staged = done["stage"]
    everything = ((1900, 1), (9999, 12))
    res = load_fact(spark, wh, f"run-{spec.name}-{year}-{uuid.uuid4().hex[:8]}", *everything)
    tables.append_table(staged.report, wh.table("load_reports"))
    return RunResult(spec.name, year, staged.report, res.appended)


def run_many(spark: SparkSession, wh: Warehouse, src: Sources, runs) -> list[RunResult]:
    """Run several (service, year) runs in the given order against one warehouse."""
    return [run_service_year(spark, wh, src, s, y) for s, y in runs]


# Batches of the standard incremental scenario: a year, then an overlapping span, twice.
BATCH_A = Batch("1-A", (2022, 1), (2022, 12))
BATCH_B = Batch("2-B", (2022, 7), (2023, 12))
BATCH_B_AGAIN = Batch("3-B", (2022, 7), (2023, 12))
STANDARD_LOADS = [BATCH_A, BATCH_B, BATCH_B_AGAIN]


def stage_all(spark: SparkSession, wh: Warehouse, src: Sources, years=(2022, 2023)) -> dict:
    """Stage every good month of ``years`` for both services (concurrently); returns the results."""
    def task(spec):
        return lambda: stage_service(src.feed(spec), src.manifest, spec, list(years), wh.staging(spec.name))
    return run_all({spec.name: task(spec) for spec in (GREEN, YELLOW)})


def load_standard_fact(spark: SparkSession, wh: Warehouse, src: Sources,
                       by_month: bool = False, mode: str = "append") -> DataFrame:
    """Stage 2022-2023 for both services and run loads A, B, B; return the fact."""
    stage_all(spark, wh, src)
    run_loads(spark, wh, STANDARD_LOADS, mode=mode, by_month=by_month)
    return wh.read_fact(spark)
