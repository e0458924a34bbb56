"""Jobs that start from the landing folder itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.concurrent import run_all
from farebox.plans.staging import read_staging, stage_landed
from farebox.plans.warehouse import Warehouse, new_warehouse
from farebox.schemas import GREEN, YELLOW
from farebox.sources import tables
from farebox.sources.landing import LISTING_SCHEMA, list_landed


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What lies below ``root``: the listing that audits, drift reports and staging need."""
    return list_landed(spark, root).drop("footer_types")


def stage_landed_files(spark: SparkSession, root: str, years=(2022, 2023), wh: Warehouse | None = None) -> DataFrame:
    """Stage the monthly files of both services below ``root``; returns all staged rows.

    The listing and the outcome of each month are kept in the warehouse as ``landed_files``
    and ``load_reports``. A column that one feed lacks is NULL in its rows.
    """
    wh = wh or new_warehouse(spark, "landed")
    tables.replace_table(list_landed(spark, root), wh.table("landed_files"))
    listing = tables.read_table(spark, wh.table("landed_files"), LISTING_SCHEMA)
    done = run_all({spec.name: lambda spec=spec: stage_landed(spark, root, listing, spec, years, wh.staging(spec.name))
                    for spec in (GREEN, YELLOW)})
    tables.append_table(done["green"].report.unionByName(done["yellow"].report), wh.table("load_reports"))
    green, yellow = (read_staging(spark, wh.staging(spec.name), spec) for spec in (GREEN, YELLOW))
    return yellow.unionByName(green, allowMissingColumns=True)
