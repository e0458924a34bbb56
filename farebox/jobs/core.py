"""Jobs for the row-level operators: conform, tag, rename, key, project, union, delta, scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import sources, staged_service
from farebox.operators import conform as cf
from farebox.operators.delta import new_trips
from farebox.plans.warehouse import new_warehouse
from farebox.schemas import GREEN, YELLOW
from farebox.sources import feeds, seed
from farebox.sources import manifest as mf


def conform_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green raw rows with the 20 declared columns cast to their declared types."""
    return cf.conform(feeds.read_feed(spark, data_dir, "green"), GREEN)


def conform_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow raw rows with the 19 declared columns cast to their declared types."""
    return cf.conform(feeds.read_feed(spark, data_dir, "yellow"), YELLOW)


def tag_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of both feeds with its lower-case service tag."""
    parts = [cf.tag_service(feeds.read_feed(spark, data_dir, s.name), s)
             .select("src_year", "src_month", "VendorID", "taxi_type") for s in (GREEN, YELLOW)]
    return parts[0].unionByName(parts[1])


def rename_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff of every raw row under the common names, as zone-less timestamps."""
    parts = []
    for s in (GREEN, YELLOW):
        df = cf.rename_timestamps(cf.conform(feeds.read_feed(spark, data_dir, s.name), s), s)
        parts.append(df.select(F.lit(s.name).alias("service"), "pickup_datetime", "dropoff_datetime"))
    return parts[0].unionByName(parts[1])


def keyed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of both feeds conformed, renamed, tagged and keyed."""
    parts = [cf.stage_rows(feeds.read_feed(spark, data_dir, s.name), s) for s in (GREEN, YELLOW)]
    return parts[1].unionByName(parts[0], allowMissingColumns=True)


def add_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip key of every raw row of both feeds."""
    return keyed_raw(spark, data_dir).select("taxi_type", "pickup_datetime", "PULocationID", "code_trip")


def project_green_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging rows of 2022-2023 in the 22 fact columns."""
    return cf.project_fact(staged_service(sources(spark, data_dir), GREEN), GREEN)


def project_yellow_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow staging rows of 2022-2023 in the 22 fact columns."""
    return cf.project_fact(staged_service(sources(spark, data_dir), YELLOW), YELLOW)


def _fact_rows(src, years) -> DataFrame:
    return cf.union_services(cf.project_fact(staged_service(src, GREEN, years), GREEN),
                             cf.project_fact(staged_service(src, YELLOW, years), YELLOW))


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow fact-shaped rows together, duplicates kept."""
    return _fact_rows(sources(spark, data_dir), (2022, 2023))


def new_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the 2023 files whose key no row of the 2022 files holds."""
    src = sources(spark, data_dir)
    return new_trips(_fact_rows(src, (2023,)), _fact_rows(src, (2022,)))


def scan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow batch of 2023-03 with the file's own column names and types."""
    return feeds.scan_month(feeds.read_feed(spark, data_dir, "yellow"), 2023, 3)


def scan_year_with_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month outcome for green and yellow, 2022 and 2023: loaded with its row count, or why not."""
    src = sources(spark, data_dir)
    status = mf.month_status(src.manifest, ["green", "yellow"], [2022, 2023])
    counts = [feeds.read_feed(spark, data_dir, s).groupBy("src_year", "src_month").count()
              .select(F.lit(s).alias("service"), F.col("src_year").alias("year"),
                      F.col("src_month").alias("month"), F.col("count").alias("n"))
              for s in ("green", "yellow")]
    counts = counts[0].unionByName(counts[1])
    out = status.join(counts, ["service", "year", "month"], "left")
    rows = F.when(F.col("status") == "loaded", F.coalesce(F.col("n"), F.lit(0))).cast("bigint")
    return out.select("service", "year", "month", "status", "reason", rows.alias("rows"))


def read_zone_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone table exported as a quoted CSV seed and read back with the declared schema."""
    wh = new_warehouse(spark, "seed")
    path = f"{wh.root}/taxi_zone_lookup_csv"
    seed.write_seed(feeds.read_zones(spark, data_dir), path)
    return seed.read_seed(spark, path)


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each monthly raw batch of both feeds, repeats included."""
    parts = [feeds.read_feed(spark, data_dir, s).groupBy("src_year", "src_month")
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("service"), "src_year", "src_month", "rows")
             for s in ("green", "yellow")]
    return parts[0].unionByName(parts[1])


def batch_preview(spark: SparkSession, data_dir: str, year: int = 2022, month: int = 1,
                  n: int = 5) -> DataFrame:
    """The first ``n`` rows of a green monthly batch under a fixed, repeatable order."""
    batch = feeds.scan_month(feeds.read_feed(spark, data_dir, "green"), year, month)
    cols = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount", "total_amount"]
    order = [F.col(c).asc_nulls_last() for c in ["lpep_pickup_datetime"] + [c for c in cols if c != "lpep_pickup_datetime"]]
    return batch.select(*cols).orderBy(*order).limit(n)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly files against landed objects, with the unbroken run from January."""
    return mf.landing_audit(feeds.read_manifest(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns missing from, and undeclared columns present in, each landed file."""
    return mf.schema_drift(feeds.read_manifest(spark, data_dir))
