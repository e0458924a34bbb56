"""Staging, insert-only loads, replacement, resumption and table maintenance on made-up feeds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.plans import pipeline as pl
from farebox.plans.loading import Batch, on_time, run_loads, staged_batch, stored, unknown_trips
from farebox.plans.staging import NoGoodMonth, read_staging, stage_service
from farebox.plans.warehouse import Sources, Warehouse
from farebox.schemas import FACT_PARTITIONS, FACT_SCHEMA, GREEN, MANIFEST_SCHEMA, YELLOW
from farebox.sources import fs, ledger, tables
from farebox.streaming.fact_load import _load_batch

from test_keys_and_conform import GREEN_RAW, YELLOW_RAW, frame, green_row, yellow_row


def manifest(spark, entries):
    """Made-up landing listing: (service, year, month, magic, footer or None)."""
    rows = []
    for service, year, month, magic, footer in entries:
        path = f"raw-landing/{service}/{year}/{service}_tripdata_{year}-{month:02d}.parquet"
        rows.append((path, service, year, month, 100, dt.datetime(2024, 1, 1), magic, footer))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


GREEN_FOOTER = [c for c in GREEN.declared_names]
YELLOW_FOOTER = [c if c != "airport_fee" else "Airport_fee" for c in YELLOW.declared_names]


def t(month, day, minute):
    return dt.datetime(2022, month, day, 10, minute)


@pytest.fixture()
def feeds(spark):
    """Made-up feeds and manifest covering repeats, resends and every kind of bad month."""
    green = frame(spark, [
        green_row(lpep_pickup_datetime=t(1, 3, 0), src_month=1),
        green_row(lpep_pickup_datetime=t(1, 3, 0), src_month=1),             # exact repeat in one file
        green_row(lpep_pickup_datetime=t(1, 4, 0), src_month=1),
        green_row(lpep_pickup_datetime=t(1, 4, 0), src_month=2, fare=9.0),  # resent next month, new fare
        green_row(lpep_pickup_datetime=t(2, 5, 0), src_month=2),
        green_row(lpep_pickup_datetime=t(3, 5, 0), src_month=3),             # month 3 is not Parquet
        green_row(lpep_pickup_datetime=t(4, 5, 0), src_month=4),             # month 4 lacks a column
        green_row(lpep_pickup_datetime=None, lpep_dropoff_datetime=None, src_month=2),
    ], GREEN_RAW)
    yellow = frame(spark, [
        yellow_row(tpep_pickup_datetime=t(1, 6, 0), src_month=1),
        yellow_row(tpep_pickup_datetime=t(2, 6, 0), src_month=2, fare_amount=-5.0),  # refund: kept
    ], YELLOW_RAW)
    lacking = [c for c in GREEN_FOOTER if c != "congestion_surcharge"]
    man = manifest(spark, [
        ("green", 2022, 1, "PAR1", GREEN_FOOTER), ("green", 2022, 2, "PAR1", GREEN_FOOTER),
        ("green", 2022, 3, "<!DO", None), ("green", 2022, 4, "PAR1", lacking),
        ("yellow", 2022, 1, "PAR1", YELLOW_FOOTER), ("yellow", 2022, 2, "PAR1", YELLOW_FOOTER),
    ])
    zones = spark.createDataFrame([(42, "Borough A", "Zone 42", "Boro Zone")],
                                  "LocationID bigint, Borough string, Zone string, service_zone string")
    return Sources(green, yellow, man, zones)


@pytest.fixture()
def wh():
    return Warehouse(tempfile.mkdtemp(prefix="farebox-wh-"))


def test_staging_leaves_rows_in_the_parts_of_the_feed(spark, feeds, wh):
    january = feeds.green.where("src_month = 1").crossJoin(spark.range(20)).drop("id").repartition(3)
    stage_service(january, feeds.manifest, GREEN, [2022], wh.staging("green"))
    assert fs.count_data_files(spark, tables.current_snapshot(spark, wh.staging("green"))) == 3
    assert read_staging(spark, wh.staging("green"), GREEN).count() == 60


def test_stage_skips_and_reports_bad_months(spark, feeds, wh):
    res = stage_service(feeds.green, feeds.manifest, GREEN, [2022], wh.staging("green"))
    report = {(r["month"]): (r["status"], r["reason"], r["rows_loaded"]) for r in res.report.collect()}
    assert report[1] == ("loaded", None, 3)
    assert report[2] == ("loaded", None, 3)
    assert report[3] == ("failed", "not_parquet", 0)
    assert report[4] == ("failed", "missing_column", 0)
    assert report[5] == ("failed", "missing", 0)
    assert read_staging(spark, wh.staging("green"), GREEN).count() == 6


def test_stage_last_month_as_written(spark, feeds, wh):
    stage_service(feeds.green, feeds.manifest, GREEN, [2022], wh.staging("green"), keep="last")
    months = {r["src_month"] for r in read_staging(spark, wh.staging("green"), GREEN).collect()}
    assert months == {2}


def test_stage_fails_when_no_month_is_good(spark, feeds, wh):
    with pytest.raises(NoGoodMonth):
        stage_service(feeds.green, feeds.manifest, GREEN, [2023], wh.staging("green"))


def _load_all(spark, feeds, wh, mode="append", by_month=False):
    for spec in (GREEN, YELLOW):
        stage_service(feeds.feed(spec), feeds.manifest, spec, [2022], wh.staging(spec.name))
    a = Batch("a", (2022, 1), (2022, 1))
    b = Batch("b", (2022, 1), (2022, 2))
    b2 = Batch("b2", (2022, 1), (2022, 2))
    return run_loads(spark, wh, [a, b, b2], mode=mode, by_month=by_month)


def test_insert_only_loads(spark, feeds, wh):
    _load_all(spark, feeds, wh)
    fact = wh.read_fact(spark)
    assert fact.columns == FACT_SCHEMA.fieldNames()
    # January: 3 green + 1 yellow; then February adds 1 green, 1 NULL-pickup green, 1 yellow;
    # the resend with a new fare is not applied and reloading adds nothing.
    assert fact.count() == 7
    assert fact.where(F.col("fare_amount") == 9.0).count() == 0
    assert fact.where(F.col("fare_amount") < 0).count() == 1


def test_duplicates_in_one_batch_all_load(spark, feeds, wh):
    _load_all(spark, feeds, wh)
    dup = wh.read_fact(spark).groupBy("code_trip").count().where("count > 1").collect()
    assert len(dup) == 1 and dup[0]["count"] == 2


def test_replace_as_written_alternates(spark, feeds, wh):
    _load_all(spark, feeds, wh, mode="replace")
    # a: 4 rows; b: the 3 Jan-Feb rows whose key is not in a; b2: the other 5 Jan-Feb rows
    assert wh.read_fact(spark).count() == 5


def test_resume_after_stop_equals_uninterrupted(spark, feeds, wh):
    for spec in (GREEN, YELLOW):
        stage_service(feeds.feed(spec), feeds.manifest, spec, [2022], wh.staging(spec.name))
    plan = [Batch("a", (2022, 1), (2022, 1)), Batch("b", (2022, 1), (2022, 2))]
    first = run_loads(spark, wh, plan, by_month=True, max_units=1)
    assert not first[-1].finished or len(first) < 2
    run_loads(spark, wh, plan, by_month=True)
    run_loads(spark, wh, plan, by_month=True)
    resumed = sorted(tuple(r) for r in wh.read_fact(spark).collect())
    other = Warehouse(tempfile.mkdtemp(prefix="farebox-wh-"))
    for spec in (GREEN, YELLOW):
        stage_service(feeds.feed(spec), feeds.manifest, spec, [2022], other.staging(spec.name))
    run_loads(spark, other, plan)
    straight = sorted(tuple(r) for r in other.read_fact(spark).collect())
    assert resumed == straight


def test_absent_tables_read_empty_with_schema(spark, wh):
    fact = wh.read_fact(spark)
    assert fact.count() == 0 and fact.columns == FACT_SCHEMA.fieldNames()
    g = read_staging(spark, wh.staging("green"), GREEN)
    assert g.count() == 0 and len(g.columns) == 24


def test_run_service_year_loads_both_services_once(spark, feeds, wh):
    pl.run_many(spark, wh, feeds, [(" Green ", 2022), ("yellow", 2022), ("green", 2022)])
    fact = wh.read_fact(spark)
    # one run stages a whole year, so the resend shares its batch with the original and both load
    assert fact.groupBy("taxi_type").count().orderBy("taxi_type").collect() == [
        ("Green", 6), ("Yellow", 2)]
    with pytest.raises(ValueError):
        pl.run_service_year(spark, wh, feeds, " fhv ", 2022)


def test_truncate_keeps_schema_and_other_table(spark, feeds, wh):
    from farebox.plans.staging import truncate_staging
    for spec in (GREEN, YELLOW):
        stage_service(feeds.feed(spec), feeds.manifest, spec, [2022], wh.staging(spec.name))
    truncate_staging(spark, wh.staging("yellow"), YELLOW)
    y = read_staging(spark, wh.staging("yellow"), YELLOW)
    assert y.count() == 0 and len(y.columns) == 23
    assert read_staging(spark, wh.staging("green"), GREEN).count() == 6


def test_replace_table_that_reads_itself(spark, wh):
    t = wh.table("t")
    tables.replace_table(spark.range(10), t)
    current = tables.read_table(spark, t, spark.range(1).schema)
    tables.replace_table(current.where("id < 4"), t)
    assert tables.read_table(spark, t, spark.range(1).schema).count() == 4


def test_dimensions_rebuild_is_idempotent(spark, feeds, wh):
    pl.build_dimensions(spark, wh, feeds.zones)
    sizes = {r["dimension"]: r["rows"] for r in pl.build_dimensions(spark, wh, feeds.zones).collect()}
    assert sizes == {"vendor": 4, "payment": 7, "rate_code": 7, "store_fwd_flag": 2, "location": 1}


def test_large_batches_are_compared_by_key_and_load_the_same(spark, feeds, wh):
    _load_all(spark, feeds, wh)
    for spec in (GREEN, YELLOW):
        stage_service(feeds.feed(spec), feeds.manifest, spec, [2022], wh.staging(spec.name))
    other = Warehouse(tempfile.mkdtemp(prefix="farebox-wh-"))
    january, both = staged_batch(spark, wh, (2022, 1), (2022, 1)), staged_batch(spark, wh, (2022, 1), (2022, 2))
    ledger.write(stored(january), other.fact, "a", FACT_PARTITIONS, together=on_time())
    want = sorted(r["code_trip"] for r in unknown_trips(spark, other, both).collect())
    assert len(want) == 3
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for few in (0, 2):  # the trip that was sent again is shuffled, then broadcast
            new = unknown_trips(spark, other, both, broadcast_keys=few)
            assert sorted(r["code_trip"] for r in new.collect()) == want
        anti = [line for line in new._jdf.queryExecution().executedPlan().toString().split("\n") if "LeftAnti" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert anti and all("BroadcastHashJoin" in line for line in anti)
    assert unknown_trips(spark, wh, both, broadcast_keys=0).isEmpty()


def test_stream_reads_an_arriving_file_once(spark, feeds, wh):
    stage_service(feeds.green, feeds.manifest, GREEN, [2022], wh.staging("green"))
    file = read_staging(spark, wh.staging("green"), GREEN).where("src_month = 1")
    read = spark.sparkContext.accumulator(0)

    def seen(month):
        read.add(1)
        return month

    _load_batch(wh, "stream")(file.withColumn("src_month", F.udf(seen, "int")("src_month")), 0)
    assert wh.read_fact(spark).count() == file.count() == read.value == 3
