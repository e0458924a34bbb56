"""Settling refunds, compared with cancelling trips one at a time. All trips are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from farebox.plans import refunds
from farebox.plans.warehouse import new_warehouse
from farebox.schemas import FACT_COLUMNS, FACT_PARTITIONS, FACT_STORED_SCHEMA
from farebox.sources import ledger

DAY = dt.datetime(2022, 5, 3, 9)


def _fact(spark, trips):
    """Fact rows of (key, tip, total, source month)."""
    rows = spark.createDataFrame(trips, "code_trip long, tip_amount double, total_amount double, month int")
    rows = rows.withColumns({"taxi_type": F.lit("Green"), "pickup_datetime": F.lit(DAY).cast("timestamp_ntz"),
                             "source_month": F.make_date(F.lit(2022), "month", F.lit(1)), "pickup_month": F.lit(dt.date(2022, 5, 1))})
    return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_STORED_SCHEMA))


def _plain(value):
    return "nan" if value is not None and math.isnan(value) else value if value is None else value + 0.0


def _cancelled(trips, arriving):
    """Brute force: every refund looks for one trip; refunds left over stay if the fact can hold them."""
    opposite = lambda v: v if v in (None, "nan") else 0.0 - v
    rows = [(k, _plain(tip), _plain(total)) for k, tip, total, _ in trips]
    amount = lambda row: row[2] if isinstance(row[2], float) else 0.0
    pool = [r for r in rows if amount(r) < 0]
    known, left = list(pool), [r for r in rows if amount(r) >= 0]
    spare = []
    for refund in pool + [(k, _plain(tip), _plain(total)) for k, tip, total, _ in arriving]:
        trip = (refund[0], opposite(refund[1]), opposite(refund[2]))
        left.remove(trip) if trip in left else spare.append(refund)
    for refund in spare:
        if refund in known:
            known.remove(refund)
            left.append(refund)
    return sorted(left, key=str)


def test_each_refund_cancels_one_trip(spark):
    pick = random.Random(5)
    amounts = [None, math.nan, 0.0, -0.0, 5.0, -5.0, 7.0, -7.0, math.inf]
    trips = [(pick.randint(1, 6), pick.choice([None, math.nan, 0.0, -0.0, 1.0, -1.0]), pick.choice(amounts), pick.randint(5, 7)) for _ in range(600)]
    arriving = [(k, tip if tip is None else -tip, -total, m) for k, tip, total, m in trips if total in (5.0, 7.0) and pick.random() < 0.4]
    wh = new_warehouse(spark, "refunds")
    ledger.write(_fact(spark, trips), wh.fact, "first", FACT_PARTITIONS)
    for _ in range(2):  # the second run changes nothing
        refunds.settle_refunds(spark, wh, _fact(spark, arriving).select(*FACT_COLUMNS), "refunds")
        got = [(r["code_trip"], _plain(r["tip_amount"]), _plain(r["total_amount"])) for r in wh.read_fact(spark).collect()]
        assert sorted(got, key=str) == _cancelled(trips, arriving)


def test_many_equal_trips_are_counted(spark):
    held = _fact(spark, [(1, 1.0, 9.0, 5)]).crossJoin(spark.range(25_000)).drop("id")
    left = refunds.unsettled(held, _fact(spark, [(1, -1.0, -9.0, 6)] * 3).select(*FACT_COLUMNS))
    assert left.count() == 24_997


def test_trips_without_a_refund_are_not_shuffled(spark, monkeypatch):
    wh, written, write = new_warehouse(spark, "refunds"), [], ledger.write
    write(_fact(spark, [(k, 1.0, 9.0, 5) for k in range(50)]), wh.fact, "first", FACT_PARTITIONS)

    def noted(df, table, load, partitions, replaces, together):
        written.append((df._jdf.queryExecution().executedPlan().toString(), df.where(together).count()))
        return write(df, table, load, partitions, replaces, together)
    monkeypatch.setattr(ledger, "write", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        refunds.settle_refunds(spark, wh, _fact(spark, [(7, -1.0, -9.0, 6)]).select(*FACT_COLUMNS), "refunds")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    (plan, in_place), = written
    assert "SortMergeJoin" not in plan and in_place == 49
    assert wh.read_fact(spark).count() == 49
