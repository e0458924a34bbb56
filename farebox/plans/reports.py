"""Reports over the fact table (or over staged rows) for dashboards and audits.

Each function takes DataFrames and returns a DataFrame. Aggregations are plain
``groupBy`` / window plans, so Spark combines partial aggregates map-side before
any shuffle; dimension lookups are broadcast joins of bounded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes, flag_class, month_start
from farebox.operators.enrich import with_zone
from farebox.sources import dimensions as dims

def _pickup():
    return F.col("pickup_datetime")


def _trips():
    return F.count(F.lit(1)).alias("trips")


def _years_months(df: DataFrame) -> DataFrame:
    return df.withColumns({"pickup_year": F.year(_pickup()).cast("int"),
                           "pickup_month": F.month(_pickup()).cast("int")})


def performance_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, passengers, distance, fares, tips and revenue per service, pickup month and borough."""
    df = _years_months(with_zone(fact, zones, "pickup"))
    return (df.groupBy("taxi_type", "pickup_year", "pickup_month", "pickup_borough")
              .agg(_trips(),
                   F.sum("passenger_count").cast("bigint").alias("passengers"),
                   F.sum("trip_distance").alias("distance"),
                   F.sum("fare_amount").alias("fare"),
                   F.sum("tip_amount").alias("tips"),
                   F.sum("total_amount").alias("revenue")))


def top_zone_pairs(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest pickup-dropoff pairs per service and pickup year."""
    agg = (fact.where(_pickup().isNotNull())
               .withColumn("pickup_year", F.year(_pickup()).cast("int"))
               .groupBy("taxi_type", "pickup_year", "pickup_location_id", "dropoff_location_id")
               .agg(_trips(), F.sum("total_amount").alias("revenue")))
    w = Window.partitionBy("taxi_type", "pickup_year").orderBy(
        F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_last(),
        F.col("dropoff_location_id").asc_nulls_last())
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
               .select("taxi_type", "pickup_year", F.col("rank").cast("int"), "pickup_location_id",
                       "dropoff_location_id", "trips", "revenue"))


def top_pickup_zones_monthly(fact: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones per service and pickup month, with zone names."""
    agg = (_years_months(fact.where(_pickup().isNotNull() & F.col("pickup_location_id").isNotNull()))
           .groupBy("taxi_type", "pickup_year", "pickup_month", "pickup_location_id").agg(_trips()))
    w = Window.partitionBy("taxi_type", "pickup_year", "pickup_month").orderBy(
        F.col("trips").desc(), F.col("pickup_location_id").asc())
    top = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    named = with_zone(top, zones, "pickup", ("Zone",))
    return named.select("taxi_type", "pickup_year", "pickup_month", F.col("rank").cast("int"),
                        "pickup_location_id", F.col("pickup_zone").alias("zone"), "trips")


def hourly_demand_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, hour and pickup borough (both services)."""
    df = with_zone(fact.where(_pickup().isNotNull()), zones, "pickup")
    return (df.groupBy(F.to_date(_pickup()).alias("pickup_date"),
                       F.hour(_pickup()).cast("int").alias("pickup_hour"), "pickup_borough")
              .agg(_trips(), F.sum("total_amount").alias("revenue")))


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Trips and mean duration by service, day of week (1 = Sunday) and pickup hour."""
    df = fact.where(_pickup().isNotNull() & F.col("dropoff_datetime").isNotNull())
    return (df.groupBy("taxi_type", F.dayofweek(_pickup()).cast("int").alias("day_of_week"),
                       F.hour(_pickup()).cast("int").alias("pickup_hour"))
              .agg(_trips(), F.avg(duration_minutes()).alias("avg_minutes")))


def payment_mix_monthly(staged: DataFrame) -> DataFrame:
    """Share of trips and revenue by payment type per service and source month."""
    pay = dims.dim_payment(staged.sparkSession).select(
        F.col("payment_type").alias("__pt"), "payment_desc")
    df = staged.join(F.broadcast(pay), F.col("payment_type").cast("bigint") == F.col("__pt"), "left")
    agg = (df.groupBy("taxi_type", "src_year", "src_month", "payment_desc")
             .agg(_trips(), F.sum("total_amount").alias("revenue")))
    w = Window.partitionBy("taxi_type", "src_year", "src_month")
    return agg.select("taxi_type", "src_year", "src_month", "payment_desc", "trips",
                      (F.col("trips") / F.sum("trips").over(w)).alias("trip_share"), "revenue")


def tip_rate_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Tip rate of credit-card trips with a positive fare, by pickup borough and service."""
    df = with_zone(fact.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)), zones, "pickup")
    return (df.groupBy("taxi_type", "pickup_borough")
              .agg(_trips(),
                   (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
                   (F.count(F.when(F.col("tip_amount") == 0, 1)) / F.count(F.lit(1))).alias("zero_tip_share")))


def duration_stats_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact duration statistics per pickup borough and service.

    Median and 90th percentile are discrete: the smallest duration with at least
    that share of the group's durations at or below it. The aggregate keeps a
    count per distinct duration, so memory grows with distinct values, not rows.
    """
    df = with_zone(fact.where(_pickup().isNotNull() & F.col("dropoff_datetime").isNotNull()), zones, "pickup")
    df = df.withColumn("minutes", duration_minutes())
    return (df.groupBy("taxi_type", "pickup_borough")
              .agg(_trips(),
                   F.avg("minutes").alias("mean_minutes"),
                   F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").alias("median_minutes"),
                   F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY minutes)").alias("p90_minutes"),
                   F.min("minutes").alias("min_minutes"),
                   F.max("minutes").alias("max_minutes")))


def _zone_ids(zones: DataFrame, service_zone: str) -> DataFrame:
    return zones.where(F.col("service_zone") == service_zone).select(F.col("LocationID").cast("bigint").alias("id"))


def airport_trips_monthly(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips from or to airport zones, with airport fees and revenue."""
    air = with_zone(with_zone(fact.where(_pickup().isNotNull()), zones, "pickup", ("service_zone",)),
                    zones, "dropoff", ("service_zone",))
    direction = (F.when(F.col("pickup_service_zone") == "Airports", F.lit("from"))
                  .when(F.col("dropoff_service_zone") == "Airports", F.lit("to")))
    df = _years_months(air.withColumn("direction", direction).where(F.col("direction").isNotNull()))
    return (df.groupBy("taxi_type", "pickup_year", "pickup_month", "direction")
              .agg(_trips(), F.sum("airport_fee").alias("airport_fees"), F.sum("total_amount").alias("revenue")))


def vendor_share_monthly(fact: DataFrame) -> DataFrame:
    """Each vendor's share of trips per service and pickup month."""
    vend = dims.dim_vendor(fact.sparkSession).select(F.col("VendorID").alias("__v"), "vendor_name")
    agg = (_years_months(fact.where(_pickup().isNotNull()))
           .groupBy("taxi_type", "pickup_year", "pickup_month", "vendor_id").agg(_trips()))
    agg = agg.join(F.broadcast(vend), F.col("vendor_id") == F.col("__v"), "left")
    w = Window.partitionBy("taxi_type", "pickup_year", "pickup_month")
    return agg.select("taxi_type", "pickup_year", "pickup_month", "vendor_id", "vendor_name", "trips",
                      (F.col("trips") / F.sum("trips").over(w)).alias("share"))


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Revenue per service and month, per service, and in total (a NULL month is a real group)."""
    df = fact.withColumn("month", month_start(_pickup()))
    agg = (df.rollup("taxi_type", "month")
             .agg(_trips(), F.sum("total_amount").alias("revenue"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("month")).when(F.col("gid") == 1, F.lit("service"))
              .otherwise(F.lit("total")))
    return agg.select(level.alias("level"), "taxi_type", "month", "trips", "revenue")


def _in_years(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where((_pickup() >= F.lit(start).cast("timestamp_ntz")) & (_pickup() < F.lit(end).cast("timestamp_ntz")))


def monthly_revenue_trend(fact: DataFrame, start: str = "2022-01-01", end: str = "2024-01-01") -> DataFrame:
    """Monthly revenue per service with a running total and the change from the previous month."""
    agg = (_in_years(fact, start, end).withColumn("month", month_start(_pickup()))
           .groupBy("taxi_type", "month").agg(F.sum("total_amount").alias("revenue")))
    w = Window.partitionBy("taxi_type").orderBy("month")
    return agg.select("taxi_type", "month", "revenue",
                      F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                       .alias("running_revenue"),
                      (F.col("revenue") - F.lag("revenue").over(w)).alias("change"))


def borough_flow_matrix(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from each pickup borough (rows) to each dropoff borough (one column each).

    Pivot values come from the zone table (bounded), plus ``unmatched`` for trips
    whose dropoff zone is unknown.
    """
    boroughs = sorted(r[0] for r in zones.select("Borough").distinct().collect())
    df = with_zone(with_zone(fact, zones, "pickup"), zones, "dropoff")
    df = df.withColumn("dropoff_borough", F.coalesce(F.col("dropoff_borough"), F.lit("unmatched")))
    out = df.groupBy("pickup_borough").pivot("dropoff_borough", boroughs + ["unmatched"]).count()
    return out.na.fill(0, subset=boroughs + ["unmatched"])


def fare_per_mile_by_rate_code(fact: DataFrame) -> DataFrame:
    """Average fare per mile by rate code and service, over positive distances."""
    rate = dims.dim_rate_code(fact.sparkSession).select(F.col("ratecodeid").alias("__r"), "rateid_desc")
    agg = (fact.where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
               .groupBy("taxi_type", "ratecodeid")
               .agg(_trips(), (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile")))
    out = agg.join(F.broadcast(rate), F.col("ratecodeid") == F.col("__r"), "left")
    return out.select("taxi_type", "ratecodeid", "rateid_desc", "trips", "fare_per_mile")


def zone_daily_counts(fact: DataFrame) -> DataFrame:
    """Daily pickups and dropoffs per zone, both services.

    Each trip contributes a pickup event and a dropoff event; one aggregation over
    the union counts both, with no join.
    """
    pick = fact.select(F.to_date(_pickup()).alias("day"), F.col("pickup_location_id").alias("location_id"),
                       F.lit(1).alias("p"), F.lit(0).alias("d"))
    drop = fact.select(F.to_date("dropoff_datetime").alias("day"),
                       F.col("dropoff_location_id").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d"))
    ev = pick.unionByName(drop).where(F.col("day").isNotNull() & F.col("location_id").isNotNull())
    return (ev.groupBy("day", "location_id")
              .agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs")))


def passenger_distribution(fact: DataFrame) -> DataFrame:
    """Trips per passenger count per service (NULL counts are a group)."""
    agg = fact.groupBy("taxi_type", "passenger_count").agg(_trips())
    w = Window.partitionBy("taxi_type")
    return agg.select("taxi_type", "passenger_count", "trips",
                      (F.col("trips") / F.sum("trips").over(w)).alias("share"))


def surcharges_monthly(fact: DataFrame, start: str = "2022-01-01", end: str = "2024-01-01") -> DataFrame:
    """Monthly congestion, airport, toll and improvement surcharge totals per service."""
    df = _in_years(fact, start, end).withColumn("month", month_start(_pickup()))
    return (df.groupBy("taxi_type", "month")
              .agg(_trips(),
                   F.sum("congestion_surcharge").alias("congestion"),
                   F.sum("airport_fee").alias("airport_fees"),
                   F.sum("tolls_amount").alias("tolls"),
                   F.sum("improvement_surcharge").alias("improvement")))


def store_fwd_share_by_vendor(fact: DataFrame) -> DataFrame:
    """Store-and-forward trips and unreadable flags per vendor and service."""
    cls = flag_class("store_and_fwd_flag")
    return (fact.groupBy("taxi_type", "vendor_id")
                .agg(_trips(),
                     F.count(F.when(cls == "Y", 1)).alias("stored"),
                     F.count(F.when(cls.isNull(), 1)).alias("unflagged")))


def service_zone_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, distance and revenue per pickup service zone, service and pickup year."""
    df = with_zone(fact, zones, "pickup", ("service_zone",)).withColumn("pickup_year", F.year(_pickup()).cast("int"))
    return (df.groupBy("taxi_type", "pickup_year", F.col("pickup_service_zone").alias("service_zone"))
              .agg(_trips(), F.sum("trip_distance").alias("distance"), F.sum("total_amount").alias("revenue")))


def zone_name_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue per pickup zone name; ids sharing a name form one row."""
    per_id = (fact.groupBy("pickup_location_id")
                  .agg(_trips(), F.sum("total_amount").alias("revenue")))
    named = with_zone(per_id, zones, "pickup", ("Zone",)).where(F.col("pickup_zone").isNotNull())
    return (named.groupBy(F.col("pickup_zone").alias("zone"))
                 .agg(F.count(F.lit(1)).alias("zone_ids"), F.sum("trips").cast("bigint").alias("trips"),
                      F.sum("revenue").alias("revenue")))


def unmatched_codes(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact codes no dimension knows, with how many trips carry each.

    Codes are counted first (partial aggregation), so only the distinct codes meet
    the dimension in a broadcast anti-join.
    """
    spark = fact.sparkSession
    zone_ids = dims.bounded_broadcast(zones.select(F.col("LocationID").cast("bigint").alias("k")),
                                      dims.ZONE_BROADCAST_ROWS)
    known = {
        "vendor": ("vendor_id", F.broadcast(dims.dim_vendor(spark).select(F.col("VendorID").alias("k")))),
        "payment": ("payment_type", F.broadcast(dims.dim_payment(spark).select(F.col("payment_type").alias("k")))),
        "rate_code": ("ratecodeid", F.broadcast(dims.dim_rate_code(spark).select(F.col("ratecodeid").alias("k")))),
        "store_fwd_flag": ("store_and_fwd_flag",
                           F.broadcast(dims.dim_store_fwd_flag(spark).select(F.col("payment_type").alias("k")))),
        "pickup_location": ("pickup_location_id", zone_ids),
        "dropoff_location": ("dropoff_location_id", zone_ids),
    }
    parts = []
    for name, (col, dim) in known.items():
        counts = (fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("k"))
                      .agg(F.count(F.lit(1)).alias("trips")))
        miss = counts.join(dim, "k", "left_anti")
        parts.append(miss.select(F.lit(name).alias("dimension"), F.col("k").cast("string").alias("code"), "trips"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CODE_COLUMNS = ("vendor_id", "passenger_count", "ratecodeid", "store_and_fwd_flag",
                "pickup_location_id", "dropoff_location_id", "payment_type", "trip_type")


def null_code_counts(fact: DataFrame) -> DataFrame:
    """NULL codes per fact column and service, from a single pass and an unpivot."""
    agg = fact.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in CODE_COLUMNS])
    out = agg.unpivot(["taxi_type", "rows"], list(CODE_COLUMNS), "column_name", "nulls")
    return out.select("taxi_type", "column_name", F.col("nulls").cast("bigint"), "rows")


def repeated_keys(df: DataFrame, key: str = "code_trip") -> DataFrame:
    """Rows whose key occurs more than once.

    Keys are counted first (a partially aggregated key-only shuffle); only the rows
    of repeated keys go on, through a semi-join that adaptive execution broadcasts
    when the repeated keys are few, so the full rows are not shuffled.
    """
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key)
    return df.join(keys, key, "left_semi")


def duplicate_trip_keys(fact: DataFrame) -> DataFrame:
    """Keys held by several fact rows, with whether those rows are all identical.

    Rows of repeated keys are reduced to distinct variants with their counts, then
    variants are counted per key; both steps aggregate partially, so a hot key is fine.
    """
    cols = fact.columns
    variants = repeated_keys(fact).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_key = (variants.groupBy("code_trip")
                       .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("__variants")))
    return per_key.select("code_trip", "rows", (F.col("__variants") == 1).alias("identical"))


def key_collisions(keyed: DataFrame) -> DataFrame:
    """Keys shared by rows whose eight key fields differ (NULL equal to NULL)."""
    from farebox.schemas import KEY_COLUMNS
    combos = repeated_keys(keyed.select("code_trip", *KEY_COLUMNS)).distinct()
    return (combos.groupBy("code_trip").agg(F.count(F.lit(1)).alias("variants"))
                  .where(F.col("variants") > 1))


def monthly_source_rank():
    return F.col("src_year") * 12 + F.col("src_month")


def late_trips(staged: DataFrame) -> DataFrame:
    """Staged rows whose pickup falls outside the month of their source file."""
    pick = F.year(_pickup()) * 12 + F.month(_pickup())
    early = (monthly_source_rank() - pick).cast("int")
    return (staged.where(_pickup().isNotNull() & (early != 0))
                  .select("taxi_type", "src_year", "src_month", "code_trip", "pickup_datetime",
                          early.alias("months_early")))


def fare_reconciliation(staged: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Staged rows whose total differs from the sum of its components by more than a cent."""
    comps = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "congestion_surcharge", "airport_fee", "ehail_fee"]
    total = None
    for c in comps:
        term = F.coalesce(F.col(c), F.lit(0.0)) if c in staged.columns else F.lit(0.0)
        total = term if total is None else total + term
    df = staged.withColumn("components", total).withColumn(
        "difference", F.col("total_amount") - F.col("components"))
    return (df.where(F.col("total_amount").isNull() | (F.abs(F.col("difference")) > tolerance))
              .select("taxi_type", "src_year", "src_month", "code_trip", "total_amount",
                      "components", "difference"))


def resent_trip_changes(staged: DataFrame) -> DataFrame:
    """Trips sent again in a later file with different money fields.

    Only rows of repeated keys take part (a key-only count comes first).
    """
    staged = repeated_keys(staged.select("code_trip", "taxi_type", "src_year", "src_month",
                                         "total_amount", "fare_amount"))
    ym = monthly_source_rank()
    per_month = (staged.withColumn("__ym", ym)
                       .groupBy("code_trip", "taxi_type", "__ym")
                       .agg(F.max("total_amount").alias("__top")))
    per_key = (per_month.groupBy("code_trip", "taxi_type")
                        .agg(F.count(F.lit(1)).alias("__months"),
                             F.min("__ym").alias("__first"), F.max("__ym").alias("__last"),
                             F.min_by("__top", "__ym").alias("first_total"),
                             F.max_by("__top", "__ym").alias("last_total"))
                        .where(F.col("__months") >= 2))
    money = (staged.select("code_trip", "total_amount", "fare_amount").distinct()
                   .groupBy("code_trip").agg(F.count(F.lit(1)).alias("__money"))
                   .where(F.col("__money") >= 2))
    out = per_key.join(money, "code_trip", "inner")

    def first_day(c):
        return F.make_date(((F.col(c) - 1) / 12).cast("int"), ((F.col(c) - 1) % 12 + 1).cast("int"), F.lit(1))
    return out.select("code_trip", "taxi_type", first_day("__first").alias("first_month"),
                      first_day("__last").alias("last_month"), "first_total", "last_total")


def staging_fact_reconciliation(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows against fact rows per service and pickup month; the gap is dropped resends."""
    label = F.initcap(F.col("taxi_type"))
    s = staged.select(label.alias("taxi_type"), month_start(_pickup()).alias("pickup_month"),
                      F.lit(1).alias("s"), F.lit(0).alias("f"))
    f = fact.select("taxi_type", month_start(_pickup()).alias("pickup_month"), F.lit(0).alias("s"), F.lit(1).alias("f"))
    agg = (s.unionByName(f).groupBy("taxi_type", "pickup_month")
            .agg(F.sum("s").cast("bigint").alias("staged"), F.sum("f").cast("bigint").alias("in_fact")))
    return agg.withColumn("gap", F.col("staged") - F.col("in_fact"))


def trip_quality_report(staged: DataFrame) -> DataFrame:
    """Rows breaking basic plausibility rules per service and source month (none removed)."""
    drop = F.col("dropoff_datetime")
    minutes = duration_minutes()
    outside = _pickup().isNotNull() & ((F.year(_pickup()) * 12 + F.month(_pickup())) != monthly_source_rank())
    return (staged.groupBy("taxi_type", "src_year", "src_month")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count(F.when(_pickup().isNull() | drop.isNull(), 1)).alias("null_pickup"),
                       F.count(F.when(drop < _pickup(), 1)).alias("negative_duration"),
                       F.count(F.when(minutes > 24 * 60, 1)).alias("over_day"),
                       F.count(F.when(F.col("trip_distance") == 0, 1)).alias("zero_distance"),
                       F.count(F.when((F.col("fare_amount") < 0) | (F.col("total_amount") < 0), 1))
                        .alias("negative_amount"),
                       F.count(F.when(outside, 1)).alias("outside_month")))


def implausibility_reasons(staged: DataFrame) -> DataFrame:
    """Each staged row with the list of plausibility rules it breaks (empty when none)."""
    drop = F.col("dropoff_datetime")
    outside = _pickup().isNotNull() & ((F.year(_pickup()) * 12 + F.month(_pickup())) != monthly_source_rank())
    rules = [
        ("null_pickup", _pickup().isNull() | drop.isNull()),
        ("negative_duration", drop < _pickup()),
        ("over_day", duration_minutes() > 24 * 60),
        ("zero_distance", F.col("trip_distance") == 0),
        ("negative_distance", F.col("trip_distance") < 0),
        ("negative_amount", (F.col("fare_amount") < 0) | (F.col("total_amount") < 0)),
        ("outside_month", outside),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return staged.withColumn("reasons", reasons)


def approx_distinct_trips(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trip keys per service and source month, with exact rows."""
    return (staged.groupBy("taxi_type", "src_year", "src_month")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.approx_count_distinct("code_trip", rsd).alias("approx_trips")))


def approx_fare_quantiles(fact: DataFrame, zones: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentiles of total_amount per service and pickup borough."""
    df = with_zone(fact.where(F.col("total_amount").isNotNull()), zones, "pickup")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("taxi_type", "pickup_borough").agg(_trips(), q.alias("__q"))
    return agg.select("taxi_type", "pickup_borough", "trips", F.col("__q")[0].alias("p50"),
                      F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def heavy_zone_pairs(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Zone pairs holding at least ``share`` of their service's trips.

    The pair domain is bounded by the zone table squared, so partial aggregation
    reduces every task's rows to at most that many counters before the shuffle;
    the counts are therefore exact, which is within any sketch's error bound.
    """
    pairs = (fact.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
                 .groupBy("taxi_type", "pickup_location_id", "dropoff_location_id")
                 .agg(F.count(F.lit(1)).alias("approx_trips")))
    totals = fact.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("__total"))
    out = pairs.join(F.broadcast(totals), "taxi_type", "inner")
    return (out.where(F.col("approx_trips") >= F.lit(share) * F.col("__total"))
               .select("taxi_type", "pickup_location_id", "dropoff_location_id", "approx_trips"))


def borough_pair_speed(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Average trip speed (mph) per service, pickup borough and dropoff borough.

    Only plausible trips count: positive duration up to a day and distance in (0, 100]
    miles. Speed is total distance over total hours, so long trips weigh more.
    """
    minutes = duration_minutes()
    ok = fact.where((minutes > 0) & (minutes <= 24 * 60) & (F.col("trip_distance") > 0)
                    & (F.col("trip_distance") <= 100))
    df = with_zone(with_zone(ok.withColumn("__hours", minutes / 60.0), zones, "pickup"), zones, "dropoff")
    return (df.groupBy("taxi_type", "pickup_borough", "dropoff_borough")
              .agg(_trips(), (F.sum("trip_distance") / F.sum("__hours")).alias("avg_mph")))
