"""Raw monthly trip batches.

A *feed* is a DataFrame of raw rows of one service, carrying the source file's
``src_year`` and ``src_month``: either a table of concatenated monthly files or the
raw zone written by :func:`land_raw`. Monthly files as they land are read by
:mod:`farebox.sources.landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import service_spec


def feed_path(data_dir: str, service: str) -> str:
    return f"{data_dir.rstrip('/')}/{service_spec(service).name}_trips.parquet"


def read_feed(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """All raw rows of one service, with the files' own column names and types."""
    return spark.read.parquet(feed_path(data_dir, service))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing-zone listing (one row per stored object)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/raw_files.parquet")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup table as delivered."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/taxi_zones.parquet")


def read_delivery_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What providers say they sent for each monthly file, as delivered."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/delivery_notes.parquet")


def scan_month(feed: DataFrame, year: int, month: int) -> DataFrame:
    """One monthly batch of a feed, values and physical types unchanged.

    The predicate is on the source columns, so it prunes partitions of a landed
    raw zone and row groups of a concatenated table.
    """
    return feed.where((F.col("src_year") == F.lit(year)) & (F.col("src_month") == F.lit(month)))


RAW_PARTITIONS = ("service", "src_year", "src_month")


def land_raw(feed: DataFrame, root: str, service: str) -> None:
    """File raw rows unchanged into the raw zone, one folder per service, year and month.

    Landing a month again replaces that month only (dynamic partition overwrite);
    other months are left as they are.
    """
    spec = service_spec(service)
    (feed.withColumn("service", F.lit(spec.name))
         .hint("rebalance", *RAW_PARTITIONS)
         .write.format("parquet")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*RAW_PARTITIONS)
         .mode("overwrite")
         .save(root))


def read_raw_zone(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the raw zone back; ``service``, ``src_year`` and ``src_month`` come from the folders."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)
