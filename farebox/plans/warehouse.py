"""Where a pipeline keeps its tables, and the inputs it reads."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import FACT_SCHEMA, FACT_STORED_SCHEMA, ServiceSpec
from farebox.sources import feeds, ledger


@dataclass(frozen=True)
class Sources:
    """The raw inputs of a pipeline: both feeds, the landing manifest and the zone seed."""

    green: DataFrame
    yellow: DataFrame
    manifest: DataFrame
    zones: DataFrame

    def feed(self, spec: ServiceSpec) -> DataFrame:
        return self.green if spec.name == "green" else self.yellow


def open_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Open the trip feeds, manifest and zones stored as tables under ``data_dir``."""
    return Sources(
        green=feeds.read_feed(spark, data_dir, "green"),
        yellow=feeds.read_feed(spark, data_dir, "yellow"),
        manifest=feeds.read_manifest(spark, data_dir),
        zones=feeds.read_zones(spark, data_dir),
    )


@dataclass(frozen=True)
class Warehouse:
    """Table locations under one root folder on shared storage."""

    root: str

    def staging(self, service: str) -> str:
        return f"{self.root}/staging_{service}"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"

    def dim(self, name: str) -> str:
        return f"{self.root}/dim_{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def loads(self) -> str:
        return f"{self.root}/_loads"

    def read_fact(self, spark: SparkSession, with_month: bool = False) -> DataFrame:
        """The fact table (empty, with the declared schema, before the first load)."""
        df = ledger.read(spark, self.fact, FACT_STORED_SCHEMA)
        return df.select(*FACT_SCHEMA.fieldNames(), *["pickup_month"] * with_month)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would not be
    visible to other executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for pipeline tables")
    return root.rstrip("/")


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    """A fresh, empty warehouse under the session's shared folder (one per run)."""
    return Warehouse(f"{shared_root(spark)}/farebox/{name}-{uuid.uuid4().hex[:12]}")
