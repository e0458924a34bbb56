"""The demand forecast must count every loaded month; a training set is read in small parts."""

from __future__ import annotations

import datetime as dt

from farebox.plans.analytics import _in_even_parts, demand_forecast


def test_forecast_counts_every_loaded_month(spark):
    at = dt.datetime
    rows = [("Green", at(2022, 1, 3, 8), 7), ("Green", at(2023, 12, 4, 8), 7), ("Yellow", at(2023, 12, 4, 8), 7),
            ("Yellow", at(2022, 1, 3, 8), 7), ("Green", at(2022, 1, 4, 9), 5)]
    fact = spark.createDataFrame(rows, "taxi_type string, pickup_datetime timestamp_ntz, pickup_location_id int")
    got = demand_forecast(fact, [("green", 2022, 1), ("green", 2023, 12), ("yellow", 2023, 12)]).collect()
    # January 2022 has five Mondays and four Tuesdays, December 2023 has four of each.
    assert {(r["location_id"], r["day_of_week"], r["pickup_hour"]): round(r["expected_pickups"], 9) for r in got} == {
        (7, 2, 8): round(2 / 9 + 1 / 4, 9), (5, 3, 9): round(1 / 8, 9)}
    assert {r["forecast_month"] for r in got} == {dt.date(2024, 1, 1)}


def test_a_large_training_set_is_split_into_even_parts(spark):
    rows = spark.range(0, 1000, 1, 1)
    parts = _in_even_parts(rows, size=300)
    held = parts.rdd.glom().map(len).collect()
    assert len(held) == 4 and max(held) <= 300 and sum(held) == 1000
    assert _in_even_parts(rows, size=1000) is rows
