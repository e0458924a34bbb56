"""Raw feed -> staging table, with a per-month load report.

One lazy plan covers every good month of the requested years and is written in
one job; per-month row counts are observed during that write instead of being
taken by a second scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.operators.conform import stage_rows
from farebox.schemas import ServiceSpec
from farebox.sources import landing, tables
from farebox.sources import manifest as mf

STAGING_PARTITIONS = ("src_year", "src_month")

REPORT_SCHEMA = "service string, year int, month int, status string, reason string, rows_loaded bigint"


class NoGoodMonth(RuntimeError):
    """Raised when none of the requested months can be staged."""


def months_filter(months: list[tuple[int, int]]) -> Column:
    """``(src_year = y AND src_month IN (...)) OR ...``: prunable by partition and row-group stats."""
    by_year: dict[int, list[int]] = {}
    for y, m in months:
        by_year.setdefault(y, []).append(m)
    cond = None
    for y, ms in sorted(by_year.items()):
        c = (F.col("src_year") == F.lit(y)) & F.col("src_month").isin(*sorted(ms))
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def staged(raw: DataFrame, manifest: DataFrame, spec: ServiceSpec, years,
           keep: str = "all") -> tuple[DataFrame, list, list[tuple[int, int]]]:
    """Lazy staging rows of the good months of ``years``, the month status rows, and the months.

    ``keep='last'`` keeps only the last good month, which is what a job that
    overwrites staging once per month leaves behind.
    """
    status = mf.status_rows(mf.month_status(manifest, [spec.name], list(years)))
    good = mf.good_months(status, spec.name)
    if not good:
        raise NoGoodMonth(f"{spec.name} {list(years)}: no month can be staged")
    if keep == "last":
        good = [good[-1]]
    elif keep != "all":
        raise ValueError("keep must be 'all' or 'last'")
    rows = stage_rows(raw.where(months_filter(good)), spec)
    return rows, status, good


@dataclass
class StageResult:
    table: str
    report: DataFrame  # REPORT_SCHEMA
    months: list[tuple[int, int]]


def stage_service(raw: DataFrame, manifest: DataFrame, spec: ServiceSpec, years, table: str,
                  keep: str = "all") -> StageResult:
    """Replace a service's staging table with the staged rows of ``years``.

    Months that are missing, not Parquet or lack a declared column are skipped and
    reported; the job fails when no month is good.
    """
    return _write_staged(*staged(raw, manifest, spec, years, keep), spec, table)


def stage_landed(spark: SparkSession, root: str, listing: DataFrame, spec: ServiceSpec, years, table: str) -> StageResult:
    """Replace a service's staging table with the trips of the monthly files below ``root``.

    ``listing`` is what :func:`farebox.sources.landing.list_landed` says of ``root``. Months are
    skipped and reported as by :func:`stage_service`; a year without any good month fails.
    """
    status = mf.status_rows(mf.month_status(listing, [spec.name], list(years)))
    good = mf.good_months(status, spec.name)
    if lacking := sorted(set(years) - {year for year, _ in good}):
        raise NoGoodMonth(f"{spec.name} {lacking}: no month can be staged")
    return _write_staged(landing.staged_files(spark, root, listing, spec, good), status, good, spec, table)


def _write_staged(rows: DataFrame, status: list, good: list[tuple[int, int]], spec: ServiceSpec, table: str) -> StageResult:
    """Write staging rows without a shuffle: a part of the feed adds at most one file to each month it has rows of."""
    obs = Observation(f"stage_{spec.name}")
    metrics = [F.count(F.when((F.col("src_year") == y) & (F.col("src_month") == m), 1))
                .alias(f"m{y}_{m}") for y, m in good]
    tables.replace_table(rows.observe(obs, *metrics), table, partition_by=STAGING_PARTITIONS, rebalance=False)
    counts = {k: tables.observed(obs, k) for k in (f"m{y}_{m}" for y, m in good)}
    return StageResult(table, _report(rows.sparkSession, spec, status, good, counts), good)


def _report(spark: SparkSession, spec: ServiceSpec, status: list,
            good: list[tuple[int, int]], counts: dict) -> DataFrame:
    rows = []
    for _, y, m, st, reason in status:  # at most 12 rows per requested year
        if (y, m) in good:
            rows.append((spec.name, y, m, "loaded", None, int(counts.get(f"m{y}_{m}", 0))))
        elif st == "loaded":
            rows.append((spec.name, y, m, "skipped", "not_last", 0))
        else:
            rows.append((spec.name, y, m, "failed", reason, 0))
    return spark.createDataFrame(sorted(rows), REPORT_SCHEMA)


def read_staging(spark: SparkSession, table: str, spec: ServiceSpec) -> DataFrame:
    return tables.read_table(spark, table, spec.staging_schema)


def truncate_staging(spark: SparkSession, table: str, spec: ServiceSpec) -> None:
    """Empty a staging table, keeping its schema."""
    tables.truncate_table(spark, table, spec.staging_schema, STAGING_PARTITIONS)
