"""The watermarked hourly counts must hold the last month too."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.streaming.hourly import STATE_PARTITIONS, end_input, start_windowed_counts


def test_hourly_counts_include_the_last_month(spark, tmp_path):
    rows = [(dt.datetime(2023, m, d, 8), 2023, m) for m in (11, 12) for d in (1, 15, 30)]
    staged = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, src_year int, src_month int")
    for month in (11, 12):
        staged.where(F.col("src_month") == month).coalesce(1).write.parquet(f"{tmp_path}/in/{month}")
    end_input(spark, f"{tmp_path}/in/end", staged.schema)
    start_windowed_counts(spark, f"{tmp_path}/in/*", staged.schema, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted((r["window_start"], r["pickups"]) for r in got) == [(at, 1) for at, _, _ in rows]


def test_state_is_kept_in_few_partitions(spark, tmp_path):
    staged = spark.createDataFrame([(dt.datetime(2023, 11, 1, 8), 2023, 11)], "pickup_datetime timestamp_ntz, src_year int, src_month int")
    staged.write.parquet(f"{tmp_path}/in/11")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    start_windowed_counts(spark, f"{tmp_path}/in/*", staged.schema, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    assert len([p for p in (tmp_path / "ckpt/state/0").iterdir() if p.name.isdigit()]) == STATE_PARTITIONS < int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
