"""Jobs that write: staging, table maintenance, fact loads, runs and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import loaded_fact, sources, staged_service
from farebox.plans import changes
from farebox.plans import pipeline as pl
from farebox.plans.key_index import load_by_index, read_index
from farebox.plans.loading import Batch, production_delta, run_loads, staged_batch
from farebox.plans.staging import read_staging, stage_service, truncate_staging as truncate
from farebox.plans.warehouse import new_warehouse
from farebox.schemas import GREEN, HISTORY_SCHEMA, HISTORY_STORED_SCHEMA, YELLOW, service_spec
from farebox.sources import feeds, fs, ledger, tables


def _stage_year(spark, src, wh, spec, year, keep="all"):
    return stage_service(src.feed(spec), src.manifest, spec, [year], wh.staging(spec.name), keep)


def stage_green_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Build the green staging table for ``year`` and return it."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "stage")
    _stage_year(spark, src, wh, GREEN, year)
    return read_staging(spark, wh.staging("green"), GREEN)


def stage_yellow_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Build the yellow staging table for ``year`` and return it."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "stage")
    _stage_year(spark, src, wh, YELLOW, year)
    return read_staging(spark, wh.staging("yellow"), YELLOW)


def stage_last_month_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging for 2022 as a job overwriting it once per month leaves it: the last good month."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "stage")
    _stage_year(spark, src, wh, GREEN, 2022, keep="last")
    return read_staging(spark, wh.staging("green"), GREEN)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month outcome of the green and yellow staging runs for 2022 and 2023."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "report")
    reports = [_stage_year(spark, src, wh, spec, year).report
               for spec in (GREEN, YELLOW) for year in (2022, 2023)]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def write_staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage green 2023, then green 2022 into the same table; the table holds only 2022."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "stage")
    _stage_year(spark, src, wh, GREEN, 2023)
    _stage_year(spark, src, wh, GREEN, 2022)
    return read_staging(spark, wh.staging("green"), GREEN)


def append_partitioned_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2022 staging appended twice to a folder partitioned by VendorID, read back."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "vendor")
    _stage_year(spark, src, wh, GREEN, 2022)
    rows = read_staging(spark, wh.staging("green"), GREEN)
    path = wh.table("by_vendor")
    for _ in range(2):
        tables.write_folder(rows, path, partition_by=("VendorID",), mode="append")
    return (spark.read.schema(GREEN.staging_schema).option("basePath", path).parquet(path)
                 .select(*GREEN.staging_columns))


def cap_output_files(spark: SparkSession, data_dir: str, max_files: int = 10) -> DataFrame:
    """Green 2022 staging written with at most ``max_files`` files, read back unchanged."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "capped")
    _stage_year(spark, src, wh, GREEN, 2022)
    path = wh.table("capped")
    tables.write_folder(read_staging(spark, wh.staging("green"), GREEN), path, mode="errorifexists",
                        max_files=max_files)
    n = fs.count_data_files(spark, path)
    if n > max_files:
        raise RuntimeError(f"{n} files written, more than {max_files}")
    return spark.read.schema(GREEN.staging_schema).parquet(path)


def truncate_staging(spark: SparkSession, data_dir: str, service: str = " Yellow ") -> DataFrame:
    """Stage green and yellow 2022, truncate one service's table; rows and columns of both."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "truncate")
    for spec in (GREEN, YELLOW):
        _stage_year(spark, src, wh, spec, 2022)
    spec = service_spec(service)
    truncate(spark, wh.staging(spec.name), spec)
    rows = []
    for s in (GREEN, YELLOW):
        df = read_staging(spark, wh.staging(s.name), s)
        rows.append((s.name, df.count(), len(df.columns)))
    return spark.createDataFrame(rows, "service string, rows bigint, columns int")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise green 2022 staging as a table, then replace it with its own 2022 pickups."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "materialize")
    _stage_year(spark, src, wh, GREEN, 2022)
    t = wh.table("t")
    tables.replace_table(read_staging(spark, wh.staging("green"), GREEN), t)
    current = tables.read_table(spark, t, GREEN.staging_schema)
    tables.replace_table(current.where(F.year("pickup_datetime") == 2022), t)
    return tables.read_table(spark, t, GREEN.staging_schema)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dimension tables (twice, to show replacement) and report their sizes."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "dims")
    pl.build_dimensions(spark, wh, src.zones)
    return pl.build_dimensions(spark, wh, src.zones)


def production_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2023 staging of both services against a fact holding the 2022 rows: the new trips."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "delta")
    for spec in (GREEN, YELLOW):
        _stage_year(spark, src, wh, spec, 2022)
    run_loads(spark, wh, [Batch("2022", (2022, 1), (2022, 12))])
    for spec in (GREEN, YELLOW):
        _stage_year(spark, src, wh, spec, 2023)
    g = read_staging(spark, wh.staging("green"), GREEN)
    y = read_staging(spark, wh.staging("yellow"), YELLOW)
    return production_delta(g, y, wh.read_fact(spark))


def load_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only loads of 2022, then 2022-07..2023-12 twice; the fact afterwards."""
    fact, _, _ = loaded_fact(spark, data_dir)
    return fact


def load_fact_replace_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same loads where each one replaces the fact with its delta."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "replace")
    return pl.load_standard_fact(spark, wh, src, mode="replace")


def read_table_absent_as_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact read before any load (no rows, declared schema) together with its read after
    the standard loads."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "absent")
    before = wh.read_fact(spark)
    after = pl.load_standard_fact(spark, wh, src)
    return before.unionByName(after)


def run_service_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs (' Green ', 2022), ('yellow', 2022), ('green', 2022), ('YELLOW', 2023); the final fact."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "runs")
    pl.run_many(spark, wh, src, [(" Green ", 2022), ("yellow", 2022), ("green", 2022), ("YELLOW", 2023)])
    return wh.read_fact(spark)


def backfill_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service and year on hand loaded into an empty warehouse in one invocation."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "backfill")
    pl.run_many(spark, wh, src, [("green", 2022), ("yellow", 2022), ("green", 2023), ("yellow", 2023)])
    return wh.read_fact(spark)


def resume_after_stop(spark: SparkSession, data_dir: str, stop_after_months: int = 6) -> DataFrame:
    """Month-by-month loads stopped after ``stop_after_months`` source months, then rerun to the end."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "resume")
    pl.stage_all(spark, wh, src)
    run_loads(spark, wh, pl.STANDARD_LOADS, by_month=True, max_units=stop_after_months)
    run_loads(spark, wh, pl.STANDARD_LOADS, by_month=True)
    return wh.read_fact(spark)


def land_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds into the raw zone, land 2022-05 again, and read the zone back."""
    wh = new_warehouse(spark, "raw")
    root = wh.table("raw")
    for s in ("green", "yellow"):
        feeds.land_raw(feeds.read_feed(spark, data_dir, s), f"{root}/{s}", s)
    for s in ("green", "yellow"):
        feeds.land_raw(feeds.scan_month(feeds.read_feed(spark, data_dir, s), 2022, 5), f"{root}/{s}", s)
    cols = ["service", "src_year", "src_month", "VendorID", "PULocationID", "DOLocationID",
            "trip_distance", "fare_amount", "total_amount", "store_and_fwd_flag"]
    parts = [feeds.read_raw_zone(spark, f"{root}/{s}").select(*cols) for s in ("green", "yellow")]
    return parts[0].unionByName(parts[1])


def fact_partitioned_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded fact with its pickup-month partition column."""
    _, _, wh = loaded_fact(spark, data_dir)
    return wh.read_fact(spark, with_month=True)


def upsert_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged months by key so a resent trip replaces its earlier version.

    2022 is merged first, then 2023, then December 2023 again; a merge keeps, per
    key, the rows of its latest source month.
    """
    src, wh = sources(spark, data_dir), new_warehouse(spark, "upsert")
    pl.stage_all(spark, wh, src)
    for load, start, end in [("2022", (2022, 1), (2022, 12)), ("2023", (2023, 1), (2023, 12)), ("2023-12", (2023, 12), (2023, 12))]:
        changes.merge_months(spark, wh, wh.fact, load, start, end)
    return wh.read_fact(spark)


def _staged_months(spark: SparkSession, wh) -> list[tuple[int, int]]:
    """The source months that staging holds, in order."""
    months = {tuple(int(part.split("=")[1]) for part in folder.split("/")) for spec in (GREEN, YELLOW)
              for folder in fs.leaf_dirs(spark, tables.current_snapshot(spark, wh.staging(spec.name))) if folder}
    return sorted(months)


def _by_month(spark: SparkSession, data_dir: str, name: str):
    src, wh = sources(spark, data_dir), new_warehouse(spark, name)
    pl.stage_all(spark, wh, src)
    return src, wh, [Batch(f"{y}-{m:02d}", (y, m), (y, m)) for y, m in _staged_months(spark, wh)]


def prune_anti_join_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month loaded by itself, known trips being looked for only in the pickup months that can hold them."""
    _, wh, months = _by_month(spark, data_dir, "pruned")
    run_loads(spark, wh, months)
    return wh.read_fact(spark)


def merge_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month merged by itself, its trips replacing earlier versions in the partitions that hold them."""
    _, wh, months = _by_month(spark, data_dir, "merged")
    for month in months:
        changes.merge_months(spark, wh, wh.fact, month.load_id, month.start, month.end)
    return wh.read_fact(spark, with_month=True)


def restate_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow 2022-05 published again without its provider 1, after all months have been loaded."""
    src, wh, months = _by_month(spark, data_dir, "restated")
    run_loads(spark, wh, months)
    new = staged_service(src, YELLOW, (2022,)).where("src_month = 5 AND NOT (VendorID <=> 1)")
    changes.restate_month(spark, wh, YELLOW, (2022, 5), new, "2022-05-restated")
    return wh.read_fact(spark)


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each trip with the time it was valid; 2023 is loaded before 2022."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "history")
    pl.stage_all(spark, wh, src)
    table = wh.table("trip_history")
    for year in (2023, 2022):
        changes.add_versions(spark, table, str(year), staged_batch(spark, wh, (year, 1), (year, 12)))
    return ledger.read(spark, table, HISTORY_STORED_SCHEMA).select(*HISTORY_SCHEMA.fieldNames())


def fact_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard loads, decided by the table of keys that stands beside the fact; that table."""
    src, wh = sources(spark, data_dir), new_warehouse(spark, "indexed")
    pl.stage_all(spark, wh, src)
    for load in pl.STANDARD_LOADS:
        load_by_index(spark, wh, load.load_id, load.start, load.end)
    return read_index(spark, wh)
