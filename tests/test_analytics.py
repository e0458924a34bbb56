"""Reports and analytics on small made-up facts, checked against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np

from farebox.operators.delta import merge_latest
from farebox.plans import analytics, reports as rp
from farebox.schemas import FACT_SCHEMA, ZONE_SCHEMA

COLS = FACT_SCHEMA.fieldNames()


def fact_rows(spark, rows):
    """Made-up fact rows from dicts; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_pagerank_matches_power_iteration(spark):
    rng = np.random.default_rng(3)
    n = 6
    zones = spark.createDataFrame([(i, "B", f"Z{i}", "Boro Zone") for i in range(1, n + 1)], ZONE_SCHEMA)
    trips = []
    for _ in range(200):
        u, v = int(rng.integers(1, n)), int(rng.integers(1, n + 1))  # zone n never picks up: dangling
        trips.append({"code_trip": 1, "taxi_type": "Green", "pickup_location_id": u, "dropoff_location_id": v})
    trips.append({"code_trip": 2, "taxi_type": "Green", "pickup_location_id": 99, "dropoff_location_id": 1})
    got = {r["location_id"]: r["rank"] for r in analytics.zone_flow_rank(fact_rows(spark, trips), zones).collect()}
    w = np.zeros((n, n))
    for t in trips:
        u, v = t["pickup_location_id"], t["dropoff_location_id"]
        if 1 <= u <= n and 1 <= v <= n:
            w[u - 1, v - 1] += 1
    r = np.full(n, 1 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += r[u] * w[u] / out[u]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[i + 1] - r[i]) < 1e-8 for i in range(n))


def test_duplicate_keys_identical_flag(spark):
    p = dt.datetime(2022, 3, 1, 8, 0)
    rows = [{"code_trip": 1, "taxi_type": "Yellow", "pickup_datetime": p, "fare_amount": 5.0},
            {"code_trip": 1, "taxi_type": "Yellow", "pickup_datetime": p, "fare_amount": 5.0},
            {"code_trip": 2, "taxi_type": "Yellow", "pickup_datetime": p, "fare_amount": 5.0},
            {"code_trip": 2, "taxi_type": "Yellow", "pickup_datetime": p, "fare_amount": 7.0},
            {"code_trip": 3, "taxi_type": "Yellow", "pickup_datetime": None}]
    got = {r["code_trip"]: (r["rows"], r["identical"]) for r in rp.duplicate_trip_keys(fact_rows(spark, rows)).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_latest_version_merge_and_reload(spark):
    base = {"taxi_type": "Green", "pickup_datetime": dt.datetime(2022, 1, 5)}
    schema = FACT_SCHEMA.simpleString()[7:-1] + ",src_year:int,src_month:int"

    def rows(items):
        return spark.createDataFrame([tuple({**base, **r}.get(c) for c in COLS) + (y, m) for r, y, m in items],
                                     "struct<" + schema + ">")
    current = rows([({"code_trip": 1, "fare_amount": 5.0}, 2022, 1), ({"code_trip": 2, "fare_amount": 6.0}, 2022, 1)])
    batch = rows([({"code_trip": 1, "fare_amount": 9.0}, 2022, 2), ({"code_trip": 1, "fare_amount": 9.5}, 2022, 2)])
    merged = merge_latest(current, batch)
    got = sorted((r["code_trip"], r["fare_amount"]) for r in merged.collect())
    assert got == [(1, 9.0), (1, 9.5), (2, 6.0)]
    again = merge_latest(merged.select(*COLS, "src_year", "src_month"), batch)
    assert sorted((r["code_trip"], r["fare_amount"]) for r in again.collect()) == got
    older = rows([({"code_trip": 2, "fare_amount": 1.0}, 2021, 12)])
    kept = merge_latest(merged.select(*COLS, "src_year", "src_month"), older)
    assert sorted((r["code_trip"], r["fare_amount"]) for r in kept.collect()) == got


def test_late_trips_sign_and_rollup_levels(spark):
    staged = spark.createDataFrame(
        [("green", 2022, 3, 1, dt.datetime(2022, 2, 27)), ("green", 2022, 3, 2, dt.datetime(2022, 4, 2)),
         ("green", 2022, 3, 3, dt.datetime(2022, 3, 9)), ("green", 2022, 3, 4, None)],
        "taxi_type string, src_year int, src_month int, code_trip bigint, pickup_datetime timestamp_ntz")
    got = {r["code_trip"]: r["months_early"] for r in rp.late_trips(staged).collect()}
    assert got == {1: 1, 2: -1}
    fact = fact_rows(spark, [{"code_trip": 1, "taxi_type": "Green", "pickup_datetime": dt.datetime(2022, 1, 5),
                              "total_amount": 10.0},
                             {"code_trip": 2, "taxi_type": "Green", "pickup_datetime": None, "total_amount": 2.0}])
    levels = sorted((r["level"], r["trips"]) for r in rp.revenue_rollup(fact).collect())
    assert levels == [("month", 1), ("month", 1), ("service", 2), ("total", 2)]


def test_fare_model_halves_the_mean_baseline_error(spark, sf_dir):
    from pyspark.sql import functions as F

    from farebox.jobs import reports
    from farebox.jobs.common import sources, staged_both
    out = reports.fare_estimate_model(spark, sf_dir)
    train = staged_both(sources(spark, sf_dir), (2022,)).where(
        "fare_amount BETWEEN 0 AND 500 AND trip_distance BETWEEN 0 AND 100 "
        "AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL")
    mean = train.agg(F.avg("fare_amount")).first()[0]
    mae, base = out.agg(F.avg(F.abs(F.col("fare_amount") - F.col("predicted_fare"))),
                        F.avg(F.abs(F.col("fare_amount") - F.lit(mean)))).first()
    assert mae <= base / 2


def test_approximate_reports_stay_within_their_bounds(spark, loaded):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from farebox.jobs.common import staged_both
    fact, src, _ = loaded
    staged = staged_both(src)
    approx = rp.approx_distinct_trips(staged)
    exact = staged.groupBy("taxi_type", "src_year", "src_month").agg(F.countDistinct("code_trip").alias("exact"))
    worst = (approx.join(exact, ["taxi_type", "src_year", "src_month"])
                   .agg(F.max(F.abs(F.col("approx_trips") - F.col("exact")) / F.col("exact"))).first()[0])
    assert worst <= 0.05
    q = rp.approx_fare_quantiles(fact, src.zones)
    vals = (rp.with_zone(fact.where(F.col("total_amount").isNotNull()), src.zones, "pickup")
              .select("taxi_type", "pickup_borough", "total_amount"))
    w = Window.partitionBy("taxi_type", "pickup_borough")
    ranked = vals.withColumn("n", F.count(F.lit(1)).over(w))
    for col, target in (("p50", 0.5), ("p90", 0.9)):
        share = (ranked.join(q.select("taxi_type", "pickup_borough", col), ["taxi_type", "pickup_borough"], "left")
                       .groupBy("taxi_type", "pickup_borough", col)
                       .agg((F.count(F.when(F.col("total_amount") <= F.col(col), 1)) / F.first("n")).alias("at_or_below"),
                            (F.count(F.when(F.col("total_amount") < F.col(col), 1)) / F.first("n")).alias("below"),
                            F.first("n").alias("n")))
        for r in share.where("n >= 200").collect():
            assert r["below"] - 0.01 <= target <= r["at_or_below"] + 0.01


def test_hot_key_holding_a_third_of_rows_stays_whole(spark):
    from pyspark.sql import functions as F

    from farebox.operators.delta import new_trips
    # made-up rows: key 7 holds 1,000 of 3,000 rows, spread over three source months
    df = (spark.range(3000)
               .select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("code_trip"),
                       F.lit("Yellow").alias("taxi_type"),
                       (F.col("id") % 5).cast("double").alias("fare_amount"),
                       F.lit(2022).alias("src_year"),
                       ((F.col("id") / 3).cast("int") % 3 + 1).cast("int").alias("src_month")))
    rows = df.select("code_trip", "taxi_type", "fare_amount")
    dup = {r["code_trip"]: r["rows"] for r in rp.duplicate_trip_keys(rows).collect()}
    assert dup == {7: 1000}
    kept = new_trips(rows, rows.where("code_trip = 7").limit(1))
    assert kept.count() == 2000 and kept.where("code_trip = 7").count() == 0
    latest = merge_latest(df.where("src_month < 3"), df.where("src_month = 3"))
    assert latest.count() == 3000 - df.where("code_trip = 7 AND src_month < 3").count()
    assert latest.where("code_trip = 7").agg(F.min("src_month")).first()[0] == 3
