"""Trip key and conformance on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import conform as cf
from farebox.schemas import GREEN, YELLOW, service_spec

GREEN_RAW = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
             "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
             "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
             "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
             "total_amount double, payment_type double, trip_type double, congestion_surcharge double, "
             "src_year int, src_month int")

YELLOW_RAW = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
              "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
              "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
              "total_amount double, congestion_surcharge double, Airport_fee double, src_year int, src_month int")

P = dt.datetime(2022, 1, 1, 0, 14, 21)
D = dt.datetime(2022, 1, 1, 0, 15, 33)


def green_row(passengers=1.0, pu=42, do=42, fare=5.0, **kw):
    """A made-up green trip; keyword arguments override its fields."""
    row = dict(VendorID=2, lpep_pickup_datetime=P, lpep_dropoff_datetime=D, store_and_fwd_flag="N",
               RatecodeID=1.0, PULocationID=pu, DOLocationID=do, passenger_count=passengers, trip_distance=0.44,
               fare_amount=fare, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0, ehail_fee=None,
               improvement_surcharge=0.3, total_amount=fare + 0.8, payment_type=1.0, trip_type=1.0,
               congestion_surcharge=0.0, src_year=2022, src_month=1)
    row.update(kw)
    return row


def yellow_row(passengers=1.0, **kw):
    """A made-up yellow trip; keyword arguments override its fields."""
    row = dict(VendorID=2, tpep_pickup_datetime=P, tpep_dropoff_datetime=D, passenger_count=passengers,
               trip_distance=0.44, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=42, DOLocationID=42,
               payment_type=1, fare_amount=5.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
               improvement_surcharge=0.3, total_amount=5.8, congestion_surcharge=0.0, Airport_fee=1.25,
               src_year=2022, src_month=1)
    row.update(kw)
    return row


def frame(spark, rows, schema):
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def keys(df):
    return [r["code_trip"] for r in df.select("code_trip").collect()]


def test_golden_keys(spark):
    g = cf.stage_rows(frame(spark, [green_row(1.0), green_row(None)], GREEN_RAW), GREEN)
    y = cf.stage_rows(frame(spark, [yellow_row(1.0)], YELLOW_RAW), YELLOW)
    assert keys(g) == [-1159486436046701182, -1862976701509389015]
    assert keys(y) == [2286245444258013622]


def test_key_ignores_money_and_swapped_null_locations_collide(spark):
    rows = [green_row(fare=5.0), green_row(fare=50.0), green_row(pu=None, do=7), green_row(pu=7, do=None)]
    k = keys(cf.stage_rows(frame(spark, rows, GREEN_RAW), GREEN))
    assert k[0] == k[1]
    assert k[2] == k[3]
    assert all(x is not None for x in k)


def test_key_does_not_depend_on_session_time_zone(spark):
    df = frame(spark, [green_row(1.0)], GREEN_RAW)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert keys(cf.stage_rows(df, GREEN)) == [-1159486436046701182]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_conform_casts_unrepresentable_to_null_and_truncates(spark):
    rows = [green_row(2.7), green_row(float("nan")), green_row(1e12), green_row(-1.0), green_row(-2.7)]
    out = cf.conform(frame(spark, rows, GREEN_RAW), GREEN).select("passenger_count").collect()
    assert [r[0] for r in out] == [2, None, None, -1, -2]


def test_conform_order_types_and_yellow_airport_fee(spark):
    g = cf.conform(frame(spark, [green_row()], GREEN_RAW), GREEN)
    assert g.columns == GREEN.declared_names + ["src_year", "src_month"]
    assert dict(g.dtypes)["passenger_count"] == "int"
    assert dict(g.dtypes)["VendorID"] == "bigint"
    y = cf.conform(frame(spark, [yellow_row()], YELLOW_RAW), YELLOW)
    assert "airport_fee" in y.columns and "Airport_fee" not in y.columns
    assert y.first()["airport_fee"] == 1.25


def test_undeclared_column_reaches_staging_but_not_fact(spark):
    # made-up extra column, as a feed might add one
    df = frame(spark, [yellow_row()], YELLOW_RAW).withColumn("cbd_fee", F.lit(0.75))
    staged = cf.stage_rows(df, YELLOW)
    assert "cbd_fee" in staged.columns
    assert "cbd_fee" not in cf.project_fact(staged, YELLOW).columns


def test_missing_declared_column_raises(spark):
    df = frame(spark, [green_row()], GREEN_RAW).drop("congestion_surcharge")
    with pytest.raises(ValueError):
        cf.conform(df, GREEN)


def test_rename_requires_feed_columns(spark):
    df = cf.conform(frame(spark, [yellow_row()], YELLOW_RAW), YELLOW)
    with pytest.raises(ValueError):
        cf.rename_timestamps(df, GREEN)


def test_fact_projection_pads_and_widens(spark):
    g = cf.project_fact(cf.stage_rows(frame(spark, [green_row()], GREEN_RAW), GREEN), GREEN).first()
    y = cf.project_fact(cf.stage_rows(frame(spark, [yellow_row()], YELLOW_RAW), YELLOW), YELLOW).first()
    assert g["taxi_type"] == "Green" and g["airport_fee"] is None and g["trip_type"] == 1
    assert y["taxi_type"] == "Yellow" and y["trip_type"] is None and y["airport_fee"] == 1.25


def test_service_names_are_normalised():
    assert service_spec(" Green ") is GREEN
    assert service_spec("YELLOW") is YELLOW
    with pytest.raises(ValueError):
        service_spec(" fhv ")
