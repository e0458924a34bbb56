"""Loads and streams that are stopped and started again, or get a month in several files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import conform_cast
from farebox.jobs.common import sources, staged_both
from farebox.plans import loading
from farebox.plans.staging import stage_service
from farebox.plans.warehouse import new_warehouse
from farebox.schemas import GREEN, YELLOW
from farebox.sources import feeds, fs, tables
from farebox.streaming.fact_load import start_fact_load
from farebox.streaming.raw_to_staging import read_streamed_staging, start_raw_to_staging


def _rows(df):
    return sorted(map(str, df.collect()))


def test_month_in_three_files_loads_like_one(spark, sf_dir):
    staged = staged_both(sources(spark, sf_dir)).where("src_year = 2022 AND src_month IN (1, 2) AND taxi_type = 'green'")
    found = []
    for files in (1, 3):
        wh = new_warehouse(spark, "stream-files")
        root = wh.table("arrivals")
        for month in (1, 2):
            rows = staged.where(F.col("src_month") == month)
            for part in range(files):
                tables.write_folder(rows.where(F.abs(F.hash("total_amount")) % files == part), f"{root}/{month}-{part}", max_files=1)
        for _ in range(2):  # a second start finds nothing new
            start_fact_load(spark, f"{root}/*", staged.schema, wh, wh.table("ckpt")).awaitTermination()
        found.append(_rows(wh.read_fact(spark)))
    assert found[0] == found[1] and found[0]


def test_load_killed_before_its_record_adds_nothing_twice(spark, sf_dir, monkeypatch):
    src, found = sources(spark, sf_dir), []
    for killed in (False, True):
        wh = new_warehouse(spark, "killed")
        for spec in (GREEN, YELLOW):
            stage_service(src.feed(spec), src.manifest, spec, (2022,), wh.staging(spec.name))
        load = lambda **more: loading.load_fact(spark, wh, "year", (2022, 1), (2022, 12), by_month=True, **more)
        if killed:
            write = fs.write_text

            def stop_at_october(session, path, text):
                if path.endswith("2022-10"):
                    raise KeyboardInterrupt
                write(session, path, text)

            with monkeypatch.context() as patch:
                patch.setattr(fs, "write_text", stop_at_october)
                with pytest.raises(KeyboardInterrupt):
                    load()
        else:
            first = load(max_units=3)
            assert [u.rsplit("=", 1)[1] for u in first.units_done] == ["1", "2", "3"]
        load()
        found.append(_rows(wh.read_fact(spark)))
    assert found[0] == found[1] and found[0]


def test_zoned_times_keep_both_passes_of_the_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1667712600,), (1667716200,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        kind = df.schema["t"].dataType
        from pyspark.sql.types import TimestampNTZType
        got = [r[0] for r in df.select(conform_cast(F.col("t"), kind, TimestampNTZType(), "America/New_York")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2022, 11, 6, 5, 30), dt.datetime(2022, 11, 6, 6, 30)]


def test_file_that_lands_before_its_listing_is_staged_later(spark, sf_dir):
    src, wh = sources(spark, sf_dir), new_warehouse(spark, "early-file")
    feed = src.feed(GREEN).where("src_year = 2022 AND src_month <= 3")
    places = [wh.table(name) for name in ("raw", "arrived", "ckpt", "report")]
    feeds.land_raw(feed, places[0], "green")
    unlisted = src.manifest.where("object_path NOT LIKE '%2022-02.parquet'")
    want = staged_both(src).where("taxi_type = 'green' AND src_year = 2022 AND src_month <= 3").select(*GREEN.staging_columns)
    for manifest, expected in ((unlisted, want.where("src_month <> 2")), (src.manifest, want)):
        start_raw_to_staging(spark, places[0], feed.schema, GREEN, *places[1:3]).awaitTermination()
        got = read_streamed_staging(spark, places[1], manifest, GREEN, (2022,), places[3])
        assert _rows(got) == _rows(expected) and got.columns == GREEN.staging_columns
        report = tables.read_table(spark, places[3], T.StructType.fromDDL("month int, status string, reason string"))
        assert report.where("month = 2").collect() == [(2, "failed", "missing") if manifest is unlisted else (2, "loaded", None)]
