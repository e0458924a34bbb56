"""Raw trip files -> staging, as a stream with a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.conform import stage_rows
from farebox.schemas import ServiceSpec
from farebox.sources import manifest as mf
from farebox.sources import tables


def raw_stream(spark: SparkSession, raw_root: str, schema: T.StructType, max_files: int = 1) -> DataFrame:
    """Raw files of a raw zone as they land (``service=/src_year=/src_month=`` folders)."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .option("basePath", raw_root)
            .parquet(raw_root))


def with_partitions(schema: T.StructType) -> T.StructType:
    """A raw feed schema with the raw zone's partition columns last."""
    fields = [f for f in schema.fields if f.name not in ("service", "src_year", "src_month")]
    return T.StructType(fields + [T.StructField("service", T.StringType()),
                                  T.StructField("src_year", T.IntegerType()),
                                  T.StructField("src_month", T.IntegerType())])


def start_raw_to_staging(spark: SparkSession, raw_root: str, raw_schema: T.StructType, spec: ServiceSpec,
                         sink: str, checkpoint: str, max_files: int = 1) -> StreamingQuery:
    """Conform a service's raw files as they arrive and append them to ``sink`` (Parquet, a folder for each month).

    The file sink commits each micro-batch exactly once, so a restart from ``checkpoint``
    resumes after the last committed file. Files of every month are kept: a file may land before
    the manifest lists it, and :func:`read_streamed_staging` decides which months count.
    Runs with an available-now trigger: it processes what has landed, then stops.
    """
    rows = raw_stream(spark, raw_root, with_partitions(raw_schema), max_files).drop("service")
    return (stage_rows(rows, spec).writeStream.format("parquet")
            .partitionBy("src_year", "src_month")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(sink))


def read_streamed_staging(spark: SparkSession, sink: str, manifest: DataFrame, spec: ServiceSpec, years, report: str) -> DataFrame:
    """The staged rows in ``sink`` of the months that ``manifest`` finds good; only their folders are read.

    The outcome of each month, with the reason where it failed, replaces the table ``report``.
    """
    status = mf.month_status(manifest, [spec.name], list(years))
    tables.replace_table(status, report)
    good = [year * 100 + month for year, month in mf.good_months(mf.status_rows(status), spec.name)]
    rows = spark.read.schema(spec.staging_schema).parquet(sink)
    return rows.where((F.col("src_year") * 100 + F.col("src_month")).isin(good)).select(*spec.staging_columns)
