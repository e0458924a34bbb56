"""Every job with reference SQL agrees with DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from farebox.jobs import core, pipeline, reports
from farebox.jobs import reference_sql as ref
from farebox.jobs.common import staged_both
from farebox.operators.enrich import enrich_trips as enrich

JOBS = {
    "conform_green": core.conform_green, "conform_yellow": core.conform_yellow,
    "tag_service": core.tag_service, "rename_timestamps": core.rename_timestamps,
    "scan_month": core.scan_month, "scan_year_with_failures": core.scan_year_with_failures,
    "delivery_reconciliation": reports.delivery_reconciliation, "longest_feed_gaps": reports.longest_feed_gaps,
    "expiring_landed_files": reports.expiring_landed_files,
    "landing_audit": core.landing_audit, "schema_drift_report": core.schema_drift_report,
    "batch_row_counts": core.batch_row_counts, "batch_preview": core.batch_preview,
    "read_zone_seed": core.read_zone_seed, "load_report": pipeline.load_report,
    "truncate_staging": pipeline.truncate_staging, "build_dimensions": pipeline.build_dimensions,
    "land_raw_months": pipeline.land_raw_months, "dim_location": reports.dim_location,
    "dim_vendor": reports.dim_vendor, "dim_payment": reports.dim_payment,
    "dim_rate_code": reports.dim_rate_code, "dim_store_fwd_flag": reports.dim_store_fwd_flag,
    "performance_summary": reports.performance_summary,
    "staging_fact_reconciliation": reports.staging_fact_reconciliation,
}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="module")
def staged(loaded):
    return staged_both(loaded[1])


@pytest.mark.parametrize("name", sorted(n for n in ref.by_query() if not n.startswith("stream_")))
def test_job_matches_reference(name, spark, sf_dir, con, loaded, staged):
    sql = ref.by_query()[name]
    fn = JOBS.get(name) or getattr(reports, name)
    fact, src, _ = loaded
    if hasattr(fn, "over_fact"):
        df = fn.over_fact(fact, src)
    elif hasattr(fn, "over_staged"):
        df = fn.over_staged(staged)
    else:
        df = fn(spark, sf_dir)
    assert_same(df, con, sql)


def test_fact_rows_match_reference(con, loaded):
    fact = loaded[0].drop("code_trip")
    assert_same(fact, con, ref.FACT_CTE + " SELECT * FROM fact")


KEYED_JOBS = {
    "stage_green_year": pipeline.stage_green_year, "stage_yellow_year": pipeline.stage_yellow_year,
    "write_staging_overwrite": pipeline.write_staging_overwrite, "cap_output_files": pipeline.cap_output_files,
    "stage_last_month_as_written": pipeline.stage_last_month_as_written,
    "union_services": core.union_services, "new_trips": core.new_trips_job,
    "production_delta": pipeline.production_delta_job,
    "load_fact_replace_as_written": pipeline.load_fact_replace_as_written,
    "run_service_year": pipeline.run_service_year, "backfill_all_years": pipeline.backfill_all_years,
    "resume_after_stop": pipeline.resume_after_stop, "upsert_resent_trips": pipeline.upsert_resent_trips,
}


@pytest.mark.parametrize("name", sorted(ref.keyless_by_query()))
def test_keyed_job_matches_reference_without_key(name, spark, sf_dir, con, loaded, staged):
    sql = ref.keyless_by_query()[name]
    if name == "load_fact_incremental":
        df = loaded[0]
    elif name in KEYED_JOBS:
        df = KEYED_JOBS[name](spark, sf_dir)
    else:
        df = getattr(reports, name).over_staged(staged)
    assert_same(df.drop("code_trip"), con, sql)


EXTRA_JOBS = {
    "add_trip_key": core.add_trip_key, "project_green_fact": core.project_green_fact,
    "project_yellow_fact": core.project_yellow_fact,
    "read_table_absent_as_empty": pipeline.read_table_absent_as_empty,
    "fact_partitioned_by_pickup_month": pipeline.fact_partitioned_by_pickup_month,
    "append_partitioned_by_vendor": pipeline.append_partitioned_by_vendor,
    "materialize_table": pipeline.materialize_table,
    "prune_anti_join_by_month": pipeline.prune_anti_join_by_month,
}


@pytest.mark.parametrize("name", sorted(n for n in ref.keyless_extra() if not n.startswith("stream_")))
def test_more_keyed_jobs_match_reference_without_key(name, spark, sf_dir, con, loaded, staged):
    sql = ref.keyless_extra()[name]
    if name in EXTRA_JOBS:
        df = EXTRA_JOBS[name](spark, sf_dir)
    elif name == "resent_trip_changes":
        df = reports.resent_trip_changes.over_staged(staged)
    elif name == "enrich_trips":
        df = enrich(loaded[0], loaded[1].zones)
    else:
        df = getattr(reports, name).over_fact(loaded[0], loaded[1])
    assert_same(df.drop("code_trip"), con, sql)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """The small tables with NULLs, repeated rows and repeated keys, beside the scale folders."""
    import os
    return os.path.join(data_root, "odd")


ODD_FACT_REPORTS = ["performance_summary", "duration_stats_by_borough", "unmatched_codes", "null_code_counts",
                    "top_zone_pairs", "store_fwd_share_by_vendor", "revenue_rollup"]


def test_reports_match_reference_on_odd_tables(spark, odd_dir):
    import os
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables next to the scale folders")
    from farebox.jobs.common import loaded_fact
    fact, src, _ = loaded_fact(spark, odd_dir)
    con = duck(odd_dir)
    from farebox.plans import reports as plans_reports
    for name in ODD_FACT_REPORTS:
        job = getattr(reports, name)
        df = job.over_fact(fact, src) if hasattr(job, "over_fact") else \
            getattr(plans_reports, name)(fact, src.zones)
        assert_same(df, con, ref.by_query()[name])
    assert_same(fact.drop("code_trip"), con, ref.FACT_CTE + " SELECT * FROM fact")
    assert_same(reports.trip_quality_report.over_staged(staged_both(src)), con, ref.TRIP_QUALITY_REPORT_SQL)
