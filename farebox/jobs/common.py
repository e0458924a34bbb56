"""Shared inputs of the jobs: sources, lazily staged rows, and the loaded fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.pipeline import load_standard_fact
from farebox.plans.staging import staged
from farebox.plans.warehouse import Sources, Warehouse, new_warehouse, open_sources
from farebox.schemas import GREEN, YELLOW, ServiceSpec

YEARS = (2022, 2023)


def sources(spark: SparkSession, data_dir: str) -> Sources:
    return open_sources(spark, data_dir)


def staged_service(src: Sources, spec: ServiceSpec, years=YEARS) -> DataFrame:
    """Staging rows of the good months of ``years`` for one service (lazy; nothing written)."""
    rows, _, _ = staged(src.feed(spec), src.manifest, spec, years)
    return rows


def staged_both(src: Sources, years=YEARS) -> DataFrame:
    """Staging rows of both services; columns a feed lacks are NULL."""
    g = staged_service(src, GREEN, years)
    y = staged_service(src, YELLOW, years)
    return y.unionByName(g, allowMissingColumns=True)


def loaded_fact(spark: SparkSession, data_dir: str, name: str = "fact") -> tuple[DataFrame, Sources, Warehouse]:
    """Stage 2022-2023 of both services and run the standard incremental loads
    (2022, then 2022-07..2023-12 twice) into a fresh warehouse; return the fact."""
    src = sources(spark, data_dir)
    wh = new_warehouse(spark, name)
    fact = load_standard_fact(spark, wh, src)
    return fact, src, wh
