"""Month status from the landing manifest: which monthly files can be staged, and why not.

A month of a service is *good* when the manifest lists its object under the exact
name ``.../{service}/{year}/{service}_tripdata_{year}-{MM}.parquet``, the object starts
with the Parquet magic and its footer holds every declared column (case ignored).
Partial uploads, other services and impossible months never match that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.schemas import PARQUET_MAGIC, SERVICES, ServiceSpec

_NAME = r"(?:^|/)([a-z]+)/(\d{4})/([a-z]+)_tripdata_(\d{4})-(\d{2})\.parquet$"

# Failure reasons, in order of precedence when one month has several objects.
REASONS = ("missing_column", "not_parquet", "missing")


def expected_months(spark: SparkSession, services, years) -> DataFrame:
    """Every (service, year, month 1-12) that should have landed; at most 12 rows per service-year."""
    rows = [(s, int(y), m) for s in services for y in years for m in range(1, 13)]
    return spark.createDataFrame(rows, "service string, year int, month int")


def parsed_objects(manifest: DataFrame) -> DataFrame:
    """Manifest rows whose name is a monthly trip file, with service, year and month parsed."""
    p = F.col("object_path")
    return (manifest
            .select("object_path", "magic", "footer_columns", "landed_at",
                    F.regexp_extract(p, _NAME, 1).alias("dir_service"),
                    F.regexp_extract(p, _NAME, 2).alias("dir_year"),
                    F.regexp_extract(p, _NAME, 3).alias("service"),
                    F.regexp_extract(p, _NAME, 4).alias("year_s"),
                    F.regexp_extract(p, _NAME, 5).alias("month_s"))
            .where((F.col("service") != "") & (F.col("service") == F.col("dir_service"))
                   & (F.col("year_s") == F.col("dir_year")))
            .withColumns({"year": F.col("year_s").cast("int"), "month": F.col("month_s").cast("int")})
            .drop("dir_service", "dir_year", "year_s", "month_s"))


def _missing_declared(spec: ServiceSpec):
    declared = F.array(*[F.lit(n.lower()) for n in spec.declared_names])
    footer = F.transform(F.col("footer_columns"), lambda c: F.lower(c))
    return F.size(F.array_except(declared, footer)) > 0


def month_status(manifest: DataFrame, services, years) -> DataFrame:
    """One row per (service, year, month): status 'loaded' or 'failed' with a reason."""
    spark = manifest.sparkSession
    objs = parsed_objects(manifest).where(F.col("service").isin(*services))
    lacks = None
    for name in services:
        cond = F.col("service") == name
        expr = _missing_declared(SERVICES[name])
        lacks = F.when(cond, expr) if lacks is None else lacks.when(cond, expr)
    rank = (F.when(F.coalesce(F.col("magic"), F.lit("")) != PARQUET_MAGIC, F.lit(2))
             .when(F.col("footer_columns").isNull(), F.lit(2))
             .when(lacks, F.lit(1))
             .otherwise(F.lit(0)))
    best = objs.groupBy("service", "year", "month").agg(F.min(rank).alias("rank"))
    exp = expected_months(spark, services, years)
    out = exp.join(F.broadcast(best), ["service", "year", "month"], "left")
    reason = (F.when(F.col("rank").isNull(), F.lit("missing"))
               .when(F.col("rank") == 2, F.lit("not_parquet"))
               .when(F.col("rank") == 1, F.lit("missing_column")))
    return out.select(
        "service", "year", "month",
        F.when(F.col("rank") == 0, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"))


def status_rows(status: DataFrame) -> list[tuple[str, int, int, str, str | None]]:
    """The month status as (service, year, month, status, reason) tuples.

    The status frame has at most 12 rows per service-year, so collecting it is bounded
    by the calendar, not by the data.
    """
    return sorted((r["service"], int(r["year"]), int(r["month"]), r["status"], r["reason"])
                  for r in status.collect())


def good_months(rows, service: str) -> list[tuple[int, int]]:
    """(year, month) pairs of the good months of one service, from :func:`status_rows`."""
    return sorted((y, m) for s, y, m, st, _ in rows if s == service and st == "loaded")


def landing_audit(manifest: DataFrame, services=("green", "yellow"), years=(2022, 2023)) -> DataFrame:
    """Expected months against landed Parquet objects.

    ``landed`` is true when the month's object exists with the Parquet magic;
    ``in_first_run`` is true when that month and every earlier month of the same
    service-year are landed, which is all a downloader stopping at its first
    failure would have landed.
    """
    spark = manifest.sparkSession
    objs = (parsed_objects(manifest).where(F.col("service").isin(*services))
            .groupBy("service", "year", "month")
            .agg(F.max(F.coalesce(F.col("magic") == PARQUET_MAGIC, F.lit(False))).alias("landed")))
    exp = expected_months(spark, services, years)
    out = exp.join(F.broadcast(objs), ["service", "year", "month"], "left")
    landed = F.coalesce(F.col("landed"), F.lit(False))
    w = (Window.partitionBy("service", "year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (out.withColumn("landed", landed)
               .withColumn("in_first_run", F.min(F.col("landed").cast("int")).over(w) == 1)
               .select("service", "year", "month", "landed", "in_first_run"))


def schema_drift(manifest: DataFrame, services=("green", "yellow")) -> DataFrame:
    """Per readable landed file: declared columns missing from its footer, and undeclared extras.

    Names are compared case-insensitively and listed lower-case, sorted.
    """
    objs = manifest.where(F.col("service").isin(*services)
                          & (F.col("magic") == PARQUET_MAGIC)
                          & F.col("footer_columns").isNotNull())
    footer = F.transform(F.col("footer_columns"), lambda c: F.lower(c))
    missing = extra = None
    for name in services:
        declared = F.array(*[F.lit(n.lower()) for n in SERVICES[name].declared_names])
        cond = F.col("service") == name
        m = F.array_sort(F.array_except(declared, footer))
        e = F.array_sort(F.array_except(footer, declared))
        missing = F.when(cond, m) if missing is None else missing.when(cond, m)
        extra = F.when(cond, e) if extra is None else extra.when(cond, e)
    return objs.select("object_path", "service", missing.alias("missing"), extra.alias("extra"))
