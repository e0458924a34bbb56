"""Loads, merges, restatements, histories and the key index over a few made-up trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.conform import add_trip_key
from farebox.operators.delta import latest_in_place
from farebox.plans import changes, key_index
from farebox.plans.loading import key_months, load_fact, staged_batch
from farebox.plans.warehouse import new_warehouse
from farebox.schemas import FACT_STORED_SCHEMA, GREEN, HISTORY_STORED_SCHEMA, YELLOW
from farebox.sources import fs, ledger, tables

MAY, JUNE, JULY = (dt.datetime(2022, month, 10, 8) for month in (5, 6, 7))

# (source month, provider, pickup, dropoff, fare). Provider 1's trip is sent again in June and July;
# provider 3's pickup goes missing in June, which leaves its key unchanged where the dropoff equals it.
TRIPS = [
    (5, 1, MAY, MAY, 10.0), (5, 1, MAY, MAY, 10.0), (5, 2, MAY, JUNE, 20.0), (5, 3, MAY, None, 30.0), (5, 4, None, None, 40.0),
    (6, 1, MAY, MAY, 11.0), (6, 3, None, MAY, 31.0), (6, 5, JUNE, JUNE, 50.0),
    (7, 1, MAY, MAY, 12.0), (7, 5, JUNE, JUNE, 51.0), (7, 6, JULY, JULY, 60.0),
]


def _staged(spark, spec, trips):
    rows = spark.createDataFrame(trips, "src_month int, VendorID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, fare_amount double")
    rows = rows.withColumns({"src_year": F.lit(2022), "taxi_type": F.lit(spec.name)})
    for field in spec.staging_schema:
        if field.name not in (*rows.columns, "code_trip"):
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    return add_trip_key(rows).select(*spec.staging_columns)


@pytest.fixture
def wh(spark):
    warehouse = new_warehouse(spark, "changes")
    for spec, trips in ((YELLOW, TRIPS), (GREEN, [])):
        tables.replace_table(_staged(spark, spec, trips), warehouse.staging(spec.name), partition_by=("src_year", "src_month"))
    return warehouse


def _fares(df):
    return sorted(row["fare_amount"] for row in df.collect())


def _load_months(spark, wh):
    for month in (5, 6, 7):
        load_fact(spark, wh, f"m{month}", (2022, month), (2022, month))


def _files(path):
    """Last write of every data file under ``path``."""
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path.removeprefix("file:")) for name in names if name.endswith(".parquet")]
    return {name: os.stat(name).st_mtime_ns for name in found}


def test_monthly_loads_keep_first_versions_and_find_keys_without_a_pickup(spark, wh):
    _load_months(spark, wh)
    assert _fares(wh.read_fact(spark)) == [10.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0]
    assert load_fact(spark, wh, "again", (2022, 5), (2022, 7)).appended == 0


def test_only_partitions_that_can_hold_a_key_are_read(spark, wh):
    _load_months(spark, wh)
    july = key_months(staged_batch(spark, wh, (2022, 7), (2022, 7)).where("vendor_id = 6"))
    months = {folder.rsplit("=", 1)[1] for folder in july.among(ledger.folders(spark, wh.fact))}
    assert months == {"2022-07-01", "__HIVE_DEFAULT_PARTITION__"}
    june = key_months(staged_batch(spark, wh, (2022, 6), (2022, 6)).where("vendor_id = 3"))
    assert june.partitions == {("Yellow", "2022-05-01"), ("Yellow", "__HIVE_DEFAULT_PARTITION__")}


def test_merges_replace_versions_across_months_and_leave_other_files_alone(spark, wh):
    merge = lambda load, month: changes.merge_months(spark, wh, wh.fact, load, (2022, month), (2022, month))
    merge("5", 5)
    merge("6", 6)
    assert _fares(wh.read_fact(spark)) == [11.0, 20.0, 31.0, 40.0, 50.0]
    before, live = _files(wh.fact), set(ledger.folders(spark, wh.fact))
    merge("7", 7)
    latest = [12.0, 20.0, 31.0, 40.0, 51.0, 60.0]
    assert _fares(wh.read_fact(spark)) == latest
    after = _files(wh.fact)
    assert all(after[name] == written for name, written in before.items())
    # Nothing in July's file concerns rows without a pickup.
    assert {f for f in live if f.endswith("PARTITION__")} <= set(ledger.folders(spark, wh.fact))
    merge("7-again", 7)
    merge("5-again", 5)  # what later months replaced stays replaced
    assert _fares(wh.read_fact(spark)) == latest


def test_restated_month_hands_its_trips_on(spark, wh):
    _load_months(spark, wh)
    new = _staged(spark, YELLOW, [t for t in TRIPS if t[0] == 5 and t[1] != 1] + [(5, 6, JULY, JULY, 61.0)])
    for load in ("restated", "restated-again"):
        changes.restate_month(spark, wh, YELLOW, (2022, 5), new, load)
        # Provider 1's trip now counts as sent in June, and provider 6's as sent in May.
        assert _fares(wh.read_fact(spark)) == [11.0, 20.0, 30.0, 40.0, 50.0, 61.0]


def test_month_restated_as_empty(spark, wh):
    _load_months(spark, wh)
    changes.restate_month(spark, wh, YELLOW, (2022, 5), _staged(spark, YELLOW, []), "withdrawn")
    assert _fares(wh.read_fact(spark)) == [11.0, 31.0, 50.0, 60.0]


@pytest.mark.parametrize("order", [(5, 6, 7), (7, 5, 6, 5)])
def test_history_does_not_depend_on_the_order_of_loads(spark, wh, order):
    table = wh.table("history")
    for n, month in enumerate(order):
        changes.add_versions(spark, table, f"{n}", staged_batch(spark, wh, (2022, month), (2022, month)))
    rows = ledger.read(spark, table, HISTORY_STORED_SCHEMA).collect()
    day = lambda month: dt.date(2022, month, 1)
    found = sorted((r["fare_amount"], r["valid_from"].month, r["valid_to"], r["current"]) for r in rows)
    assert found == [(10.0, 5, day(6), False), (10.0, 5, day(6), False), (11.0, 6, day(7), False), (12.0, 7, None, True),
                     (20.0, 5, None, True), (30.0, 5, day(6), False), (31.0, 6, None, True), (40.0, 5, None, True),
                     (50.0, 6, day(7), False), (51.0, 7, None, True), (60.0, 7, None, True)]


def test_key_index_stays_in_step_with_the_fact(spark, wh, monkeypatch):
    load = lambda name, *months: key_index.load_by_index(spark, wh, name, *((2022, m) for m in months), buckets=2)
    in_step = lambda: (sorted(r[0] for r in key_index.read_index(spark, wh).collect())
                       == sorted(r[0] for r in wh.read_fact(spark).select("code_trip").distinct().collect()))
    load("a", 5, 6)
    assert in_step()
    write = ledger.write

    def stopped(*args):
        write(*args)
        raise KeyboardInterrupt  # after the fact has been written, before its keys are

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ledger, "write", stopped)
        load("b", 5, 7)
    assert not in_step()
    assert load("b", 5, 7) == 0 and in_step()
    assert load("c", 5, 7) == 0 and in_step()
    expected = new_warehouse(spark, "plain")
    for spec in (GREEN, YELLOW):
        tables.replace_table(tables.read_table(spark, wh.staging(spec.name), spec.staging_schema), expected.staging(spec.name), ("src_year", "src_month"))
    load_fact(spark, expected, "a", (2022, 5), (2022, 6))
    load_fact(spark, expected, "b", (2022, 5), (2022, 7))
    assert _fares(wh.read_fact(spark)) == _fares(expected.read_fact(spark))


def test_large_batches_join_the_index_without_shuffling_it(spark, wh):
    from farebox.operators.delta import new_trips
    key_index.load_by_index(spark, wh, "a", (2022, 5), (2022, 7), buckets=2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = new_trips(staged_batch(spark, wh, (2022, 5), (2022, 7)), key_index.read_index(spark, wh), broadcast_keys=0)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 2  # the batch of each service


def test_stopped_write_is_not_seen_and_can_be_repeated(spark, monkeypatch):
    table = new_warehouse(spark, "ledger").table("t")
    rows = lambda *ids: spark.createDataFrame([(i, i % 2) for i in ids], "id long, p int")
    schema = rows(1).schema
    ids = lambda: sorted(r["id"] for r in ledger.read(spark, table, schema).collect())
    assert ids() == []
    assert ledger.write(rows(1, 2), table, "a", ["p"]) == 2
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        def stop(session, path, text):
            fs_write(session, path, text[:5])  # a record cut short
            raise KeyboardInterrupt
        fs_write = fs.write_text
        patch.setattr(fs, "write_text", stop)
        ledger.write(rows(3, 4), table, "b", ["p"])
    assert ids() == [1, 2]
    assert ledger.write(rows(3, 4), table, "b", ["p"]) == 2
    assert ledger.write(rows(3, 4), table, "b", ["p"]) == 0
    assert ids() == [1, 2, 3, 4]
    assert ledger.write(rows(), table, "none", ["p"]) == 0 and ledger.committed(spark, table, "none")
    odd = [f for f in ledger.folders(spark, table) if f.endswith("p=1")]
    ledger.write(rows(5), table, "c", ["p"], replaces=odd)
    assert ids() == [2, 4, 5]
    with pytest.raises(ValueError):
        ledger.write(rows(6), table, "../x", ["p"])


def test_stored_fact_keeps_source_months(spark, wh):
    _load_months(spark, wh)
    months = ledger.read(spark, wh.fact, FACT_STORED_SCHEMA).groupBy("source_month").count().collect()
    assert {r["source_month"].month: r["count"] for r in months} == {5: 5, 6: 1, 7: 1}


def test_merge_does_not_shuffle_the_trips_that_stay(spark, wh, monkeypatch):
    changes.merge_months(spark, wh, wh.fact, "m5", (2022, 5), (2022, 5))
    plans, write = [], ledger.write

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *rest)
    monkeypatch.setattr(ledger, "write", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        changes.merge_months(spark, wh, wh.fact, "m6", (2022, 6), (2022, 6))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    anti = [line for line in plans[0].split("\n") if "LeftAnti" in line]
    assert anti and all("BroadcastHashJoin" in line for line in anti)
    assert _fares(wh.read_fact(spark)) == [11.0, 20.0, 31.0, 40.0, 50.0]


def test_a_range_of_months_is_merged_without_moving_its_rows(spark, wh):
    batch = staged_batch(spark, wh, (2022, 5), (2022, 7))
    latest, in_place = latest_in_place(batch)
    assert in_place and "hashpartitioning" not in latest._jdf.queryExecution().executedPlan().toString()
    moved, in_place = latest_in_place(batch, broadcast_keys=0)
    assert not in_place
    changes.merge_months(spark, wh, wh.fact, "all", (2022, 5), (2022, 7))
    assert _fares(latest) == _fares(moved) == _fares(wh.read_fact(spark)) == [12.0, 20.0, 31.0, 40.0, 51.0, 60.0]
