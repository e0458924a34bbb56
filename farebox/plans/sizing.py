"""Session sizing for a given input, applied only when the caller asks for it.

Shuffle partitions are sized from the bytes the feeds hold, so that each reduce
task handles about ``target_bytes`` of (compressed) input; adaptive execution then
coalesces small partitions and splits skewed ones at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.sources import fs

MB = 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * MB, minimum: int = 8,
                           maximum: int = 100_000) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input at ``target_bytes`` per task."""
    return max(minimum, min(maximum, -(-input_bytes // target_bytes)))


def sizing_for(spark: SparkSession, data_dir: str, target_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for the feeds under ``data_dir``: scan split size, shuffle partitions, AQE sizes."""
    total = sum(fs.total_bytes(spark, f"{data_dir.rstrip('/')}/{t}.parquet")
                for t in ("green_trips", "yellow_trips"))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(total, target_bytes)),
    }


def apply_sizing(spark: SparkSession, data_dir: str, target_bytes: int = 256 * MB) -> dict[str, str]:
    """Set :func:`sizing_for`'s settings on the session and return them."""
    conf = sizing_for(spark, data_dir, target_bytes)
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
