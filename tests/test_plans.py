"""Physical-plan checks: pruning and pushdown at the scan, broadcast joins, no Python on the data path."""

from __future__ import annotations

import os

import pytest

from farebox.jobs.common import staged_service
from farebox.operators.delta import new_trips
from farebox.operators.conform import project_fact
from farebox.plans import reports as rp
from farebox.plans.warehouse import open_sources
from farebox.schemas import GREEN


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(spark, data_root):
    return open_sources(spark, os.path.join(data_root, "sf0.001"))


def test_month_filter_is_pushed_into_the_scan(small):
    p = plan(staged_service(small, GREEN, (2022,)))
    assert "PushedFilters: [IsNotNull(src_year), EqualTo(src_year,2022), In(src_month" in p


def test_anti_join_reads_only_keys_and_broadcasts_small_batches(spark, small):
    batch = project_fact(staged_service(small, GREEN, (2023,)), GREEN)
    existing = project_fact(staged_service(small, GREEN, (2022,)), GREEN)
    p = plan(new_trips(batch, existing))
    assert "LeftSemi" in p and "LeftAnti" in p and "BroadcastExchange" in p
    assert "SortMergeJoin" not in p


def test_reports_broadcast_zones_and_use_no_python(spark, small):
    fact = project_fact(staged_service(small, GREEN, (2022,)), GREEN)
    for df in (rp.performance_summary(fact, small.zones), rp.duration_stats_by_borough(fact, small.zones),
               rp.top_zone_pairs(fact), rp.unmatched_codes(fact, small.zones)):
        p = plan(df)
        assert "Python" not in p
        assert "SortMergeJoin" not in p
    assert "BroadcastHashJoin" in plan(rp.performance_summary(fact, small.zones))


def test_shuffled_anti_join_agrees_with_broadcast_path(spark, small):
    batch = project_fact(staged_service(small, GREEN, (2022, 2023)), GREEN)
    existing = project_fact(staged_service(small, GREEN, (2022,)), GREEN)
    small_path = new_trips(batch, existing)
    large_path = new_trips(batch, existing, broadcast_keys=0)
    assert "LeftSemi" not in plan(large_path)
    rows = sorted(tuple(r) for r in small_path.collect())
    assert rows == sorted(tuple(r) for r in large_path.collect())
    assert len(rows) == batch.count() - batch.join(existing.select("code_trip").distinct(), "code_trip").count()


def test_sizing_scales_partitions_with_input(spark, data_root):
    from farebox.plans.sizing import shuffle_partitions_for, sizing_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100_000
    assert shuffle_partitions_for(10 * 1024 ** 3) == 40
    conf = sizing_for(spark, os.path.join(data_root, "sf0.01"))
    assert conf["spark.sql.shuffle.partitions"] == "8"
