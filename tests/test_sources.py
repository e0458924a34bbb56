"""Sources and sinks: seed CSV round trip, raw landing, monthly files with type drift, manifest rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from farebox.plans.staging import NoGoodMonth, read_staging, stage_landed
from farebox.schemas import GREEN, MANIFEST_SCHEMA
from farebox.sources import feeds, manifest as mf
from farebox.sources.landing import LISTING_SCHEMA, list_landed


def test_landing_a_month_again_replaces_only_that_month(spark):
    root = os.path.join(tempfile.mkdtemp(), "raw")
    df = spark.createDataFrame([(1, 2022, 4), (2, 2022, 5), (3, 2022, 5)], "VendorID bigint, src_year int, src_month int")
    feeds.land_raw(df, root, "green")
    feeds.land_raw(df.where("src_month = 5"), root, "green")
    back = feeds.read_raw_zone(spark, root)
    assert back.groupBy("src_month").count().orderBy("src_month").collect() == [(4, 1), (5, 2)]
    assert {r["service"] for r in back.collect()} == {"green"}


def _write_month(spark, path, passenger_type):
    cols = []
    for name, dtype in GREEN.declared:
        t = dtype.simpleString()
        if name == "passenger_count":
            t = passenger_type
        cols.append(f"CAST(NULL AS {t}) AS {name}" if name not in ("VendorID", "passenger_count", "trip_distance")
                    else f"CAST({'2.0' if name == 'passenger_count' else '1'} AS {t}) AS {name}")
    spark.sql("SELECT " + ", ".join(cols)).write.parquet(path)


def _month_file(root, year, month):
    return f"{root}/green/{year}/green_tripdata_{year}-{month:02d}.parquet"


def test_landed_files_are_listed_and_staged_whatever_their_types(spark):
    root = tempfile.mkdtemp()
    for month, kind in ((1, "double"), (2, "bigint")):
        folder = f"{root}-{month}"
        _write_month(spark, folder, kind)
        os.makedirs(f"{root}/green/2022", exist_ok=True)
        part, = [n for n in os.listdir(folder) if n.endswith(".parquet")]
        os.rename(f"{folder}/{part}", _month_file(root, 2022, month))
    for month, text in ((4, "<!DOCTYPE html>"), (5, ""), (13, "PAR1")):  # made-up error page, empty object and stub
        with open(_month_file(root, 2022, month), "w") as fh:
            fh.write(text)
    listing = list_landed(spark, root)
    assert listing.schema.simpleString() == LISTING_SCHEMA.simpleString()
    found = {r["file_month"]: r for r in listing.collect()}
    assert {m: (r["magic"], r["row_count"]) for m, r in found.items()} == {
        1: ("PAR1", 1), 2: ("PAR1", 1), 4: ("<!DO", None), 5: (None, None), 13: ("PAR1", None)}
    assert found[1]["object_path"] == "green/2022/green_tripdata_2022-01.parquet" and found[1]["service"] == "green"
    assert found[1]["footer_columns"][0] == "VendorID" and found[5]["size_bytes"] == 0

    staged = stage_landed(spark, root, listing, GREEN, [2022], f"{root}/staging")
    rows = read_staging(spark, staged.table, GREEN).select("passenger_count", "src_month", "code_trip").orderBy("src_month").collect()
    assert [(r[0], r[1]) for r in rows] == [(2, 1), (2, 2)] and rows[0]["code_trip"] == rows[1]["code_trip"]
    report = {r["month"]: (r["status"], r["reason"], r["rows_loaded"]) for r in staged.report.collect()}
    assert report[2] == ("loaded", None, 1) and report[3] == ("failed", "missing", 0) and report[4] == ("failed", "not_parquet", 0)
    with pytest.raises(NoGoodMonth):
        stage_landed(spark, root, listing, GREEN, [2022, 2023], f"{root}/other")


def test_month_status_rules(spark):
    declared = GREEN.declared_names
    objects = [
        ("raw-landing/green/2022/green_tripdata_2022-01.parquet", "PAR1", [c.upper() for c in declared]),
        ("raw-landing/green/2022/green_tripdata_2022-02.parquet.part-1", "PAR1", None),
        ("raw-landing/green/2022/green_tripdata_2022-03.parquet", None, None),
        ("raw-landing/green/2022/green_tripdata_2022-13.parquet", "PAR1", declared),
        ("raw-landing/green/2022/green_tripdata_2022-04.parquet", "PAR1", declared[:-1]),
    ]
    man = spark.createDataFrame([(p, "green", 2022, 1, 1, dt.datetime(2024, 1, 1), m, f) for p, m, f in objects],
                                MANIFEST_SCHEMA)
    status = {(m): (st, r) for _, _, m, st, r in mf.status_rows(mf.month_status(man, ["green"], [2022]))}
    assert status[1] == ("loaded", None)
    assert status[2] == ("failed", "missing")
    assert status[3] == ("failed", "not_parquet")
    assert status[4] == ("failed", "missing_column")
    assert len(status) == 12
    audit = {r["month"]: (r["landed"], r["in_first_run"]) for r in mf.landing_audit(man, ["green"], [2022]).collect()}
    assert audit[1] == (True, True) and audit[2] == (False, False) and audit[4] == (True, False)
