"""Report jobs: each loads the fact (or stages the feeds) and runs one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import loaded_fact, sources, staged_both
from farebox.jobs.core import keyed_raw
from farebox.operators.enrich import enrich_trips as enrich
from farebox.plans import monitoring
from farebox.plans import reports as rp
from farebox.plans.loading import run_loads
from farebox.plans.pipeline import BATCH_A, read_dimension, stage_all
from farebox.plans.warehouse import new_warehouse
from farebox.schemas import PARQUET_MAGIC
from farebox.sources import dimensions as dims
from farebox.sources import feeds, tables
from farebox.sources import manifest as mf


def _fact(spark, data_dir):
    fact, src, wh = loaded_fact(spark, data_dir)
    return fact, src, wh


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard summary, written as a table (replacing the previous one) and read back."""
    fact, src, wh = _fact(spark, data_dir)
    summary = rp.performance_summary(fact, src.zones)
    table = wh.table("performance_summary")
    tables.replace_table(summary, table)
    return tables.read_table(spark, table, summary.schema)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, src, _ = _fact(spark, data_dir)
    return enrich(fact, src.zones)


def _fact_report(fn, with_zones: bool):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        fact, src, _ = _fact(spark, data_dir)
        return fn(fact, src.zones) if with_zones else fn(fact)
    job.__name__ = fn.__name__
    job.__doc__ = f"Load the fact, then: {(fn.__doc__ or '').strip().splitlines()[0]}"
    job.over_fact = (lambda fact, src: fn(fact, src.zones)) if with_zones else (lambda fact, src: fn(fact))
    return job


def _staged_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(staged_both(sources(spark, data_dir)))
    job.__name__ = fn.__name__
    job.__doc__ = f"Stage both feeds, then: {(fn.__doc__ or '').strip().splitlines()[0]}"
    job.over_staged = fn
    return job


top_zone_pairs = _fact_report(rp.top_zone_pairs, False)
top_pickup_zones_monthly = _fact_report(rp.top_pickup_zones_monthly, True)
hourly_demand_by_borough = _fact_report(rp.hourly_demand_by_borough, True)
weekday_hour_profile = _fact_report(rp.weekday_hour_profile, False)
tip_rate_by_borough = _fact_report(rp.tip_rate_by_borough, True)
duration_stats_by_borough = _fact_report(rp.duration_stats_by_borough, True)
airport_trips_monthly = _fact_report(rp.airport_trips_monthly, True)
vendor_share_monthly = _fact_report(rp.vendor_share_monthly, False)
revenue_rollup = _fact_report(rp.revenue_rollup, False)
monthly_revenue_trend = _fact_report(rp.monthly_revenue_trend, False)
borough_flow_matrix = _fact_report(rp.borough_flow_matrix, True)
fare_per_mile_by_rate_code = _fact_report(rp.fare_per_mile_by_rate_code, False)
zone_daily_counts = _fact_report(rp.zone_daily_counts, False)
passenger_distribution = _fact_report(rp.passenger_distribution, False)
surcharges_monthly = _fact_report(rp.surcharges_monthly, False)
store_fwd_share_by_vendor = _fact_report(rp.store_fwd_share_by_vendor, False)
service_zone_summary = _fact_report(rp.service_zone_summary, True)
zone_name_revenue = _fact_report(rp.zone_name_revenue, True)
unmatched_codes = _fact_report(rp.unmatched_codes, True)
null_code_counts = _fact_report(rp.null_code_counts, False)
duplicate_trip_keys = _fact_report(rp.duplicate_trip_keys, False)
approx_fare_quantiles = _fact_report(rp.approx_fare_quantiles, True)
approx_heavy_zone_pairs = _fact_report(rp.heavy_zone_pairs, False)

payment_mix_monthly = _staged_report(rp.payment_mix_monthly)
late_trips = _staged_report(rp.late_trips)
fare_reconciliation = _staged_report(rp.fare_reconciliation)
trip_quality_report = _staged_report(rp.trip_quality_report)
approx_distinct_trips = _staged_report(rp.approx_distinct_trips)
resent_trip_changes = _staged_report(rp.resent_trip_changes)


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows against fact rows per service and pickup month."""
    fact, src, _ = _fact(spark, data_dir)
    return rp.staging_fact_reconciliation(staged_both(src), fact)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys shared by rows whose key fields differ, over every raw row."""
    return rp.key_collisions(keyed_raw(spark, data_dir))


def quarantine_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged rows into an accepted table and a quarantine table with reasons.

    Both tables are written; the result is every staged row's key with its verdict
    and reasons, so accepted plus quarantined equals staged.
    """
    src, wh = sources(spark, data_dir), new_warehouse(spark, "quarantine")
    flagged = rp.implausibility_reasons(staged_both(src))
    flagged = flagged.withColumn("accepted", F.size("reasons") == 0)
    tables.replace_table(flagged.where("accepted").drop("reasons", "accepted"), wh.table("accepted"))
    tables.replace_table(flagged.where("NOT accepted").drop("accepted"), wh.table("quarantine"))
    acc = tables.read_table(spark, wh.table("accepted"), flagged.drop("reasons", "accepted").schema)
    qua = tables.read_table(spark, wh.table("quarantine"), flagged.drop("accepted").schema)
    cols = ["taxi_type", "src_year", "src_month", "code_trip"]
    return (acc.select(*cols, F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons"))
               .unionByName(qua.select(*cols, F.lit(False).alias("accepted"), "reasons")))


def _dimension_job(name: str, build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        src, wh = sources(spark, data_dir), new_warehouse(spark, "dim")
        from farebox.plans.pipeline import build_dimensions
        build_dimensions(spark, wh, src.zones)
        return read_dimension(spark, wh, name)
    job.__name__ = f"dim_{name}"
    job.__doc__ = build.__doc__ or f"The {name} dimension as written by the dimension build."
    return job


dim_vendor = _dimension_job("vendor", dims.dim_vendor)
dim_payment = _dimension_job("payment", dims.dim_payment)
dim_rate_code = _dimension_job("rate_code", dims.dim_rate_code)
dim_store_fwd_flag = _dimension_job("store_fwd_flag", dims.dim_store_fwd_flag)
dim_location = _dimension_job("location", dims.dim_location)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact, then rank zones by PageRank over the trip flow graph."""
    from farebox.plans.analytics import zone_flow_rank as rank
    fact, src, _ = _fact(spark, data_dir)
    return rank(fact, src.zones)


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on staged 2022 trips and predict staged 2023 trips."""
    from farebox.plans.analytics import fare_estimate_model as fit
    src = sources(spark, data_dir)
    return fit(staged_both(src, (2022,)), staged_both(src, (2023,)))


def demand_forecast_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact, then forecast next month's hourly pickups per zone, weekday and hour."""
    from farebox.plans.analytics import demand_forecast
    fact, src, _ = _fact(spark, data_dir)
    status = mf.status_rows(mf.month_status(src.manifest, ["green", "yellow"], [2022, 2023]))
    return demand_forecast(fact, [(service, y, m) for service, y, m, st, _ in status if st == "loaded"])


borough_pair_speed = _fact_report(rp.borough_pair_speed, True)
peak_trips_in_progress = _fact_report(monitoring.peak_trips_in_progress, False)
fare_outliers_by_route = _fact_report(monitoring.fare_outliers_by_route, False)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what landed with the providers' delivery notes."""
    src = sources(spark, data_dir)
    return monitoring.delivery_reconciliation(src.green, src.yellow, feeds.read_delivery_notes(spark, data_dir))


def longest_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds, then find each provider's longest silence in each month."""
    src = sources(spark, data_dir)
    status = mf.status_rows(mf.month_status(src.manifest, ["green", "yellow"], [2022, 2023]))
    return monitoring.longest_feed_gaps(staged_both(src), [(service, y, m) for service, y, m, st, _ in status if st == "loaded"])


def expiring_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the months of 2022, then list landed files with the trips that would be lost with them."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "expiring")
    stage_all(spark, wh, src, (2022,))
    run_loads(spark, wh, [BATCH_A])
    landed = mf.parsed_objects(src.manifest).where(F.col("magic") == PARQUET_MAGIC)
    landed = landed.where(F.col("service").isin("green", "yellow") & F.col("month").between(1, 12))
    return monitoring.expiring_landed_files(landed, keyed_raw(spark, data_dir), wh.read_fact(spark))
