"""Checks on fleets, deliveries and fares: what dispatchers, data stewards and auditors watch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Landed files are deleted this many days after they land.
KEPT_DAYS = 60

#: Differences between doubles below this many dollars are rounding.
_HALF_CENT = 0.005


def peak_trips_in_progress(fact: DataFrame) -> DataFrame:
    """The most trips under way at one moment, per service and day, and when that was first so.

    Pickups count up and dropoffs down. A day starts with the balance of all days before it, so
    that each day is summed up by itself, however long trips last; the days of the calendar are
    few enough to be summed in a row. Trips without a positive duration are left out.
    """
    trips = fact.where("dropoff_datetime > pickup_datetime")
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    events = trips.select("taxi_type", F.inline(F.array(event("pickup_datetime", 1), event("dropoff_datetime", -1))))
    moments = events.groupBy("taxi_type", "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))

    spans = moments.groupBy("taxi_type").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    before = Window.partitionBy("taxi_type").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    balance = (spans.join(moments.groupBy("taxi_type", "day").agg(F.sum("change").alias("net")), ["taxi_type", "day"], "left")
               .select("taxi_type", "day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("change")))
    # The balance is an event of each midnight, together with what happens at midnight itself.
    opened = balance.select("taxi_type", F.col("day").cast("timestamp_ntz").alias("at"), "change", "day")
    all_moments = (moments.unionByName(opened)
                   .groupBy("taxi_type", "day", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("taxi_type", "day").orderBy("at")
    running = all_moments.withColumn("under_way", F.sum("change").over(so_far))
    highest = F.max(F.struct("under_way", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("_first"), "at")).alias("top")
    return (running.groupBy("taxi_type", "day").agg(highest).where("top.under_way > 0")
            .select("taxi_type", "day", F.col("top.under_way").alias("peak"), F.col("top.at").alias("peak_from")))


def delivery_reconciliation(green: DataFrame, yellow: DataFrame, notes: DataFrame) -> DataFrame:
    """Records and amounts that landed, beside what providers say they sent, per file and provider.

    Both sides are added up by themselves first and then together, so that a side without rows
    counts as 0 and a missing provider code forms its own group. Amounts that are no numbers count 0.
    """
    amount = F.col("total_amount")
    usable = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != float("inf"))
    cents = F.when(usable, F.round(F.round(amount, 2) * 100).cast("bigint")).otherwise(0)
    key, zero = ["service", "file_year", "file_month", "VendorID"], F.lit(0).cast("bigint")
    sides = notes.select(F.lower(F.trim("service")).alias("service"), "file_year", "file_month", "VendorID",
                         F.col("records").alias("stated_records"), zero.alias("landed_records"),
                         F.col("amount_cents").alias("stated_cents"), zero.alias("landed_cents"))
    for service, trips in (("green", green), ("yellow", yellow)):
        sides = sides.unionByName(trips.select(
            F.lit(service).alias("service"), F.col("src_year").alias("file_year"), F.col("src_month").alias("file_month"), "VendorID",
            zero.alias("stated_records"), F.lit(1).cast("bigint").alias("landed_records"),
            zero.alias("stated_cents"), cents.alias("landed_cents")))
    counts = ["stated_records", "landed_records", "stated_cents", "landed_cents"]
    total = sides.groupBy(*key).agg(*[F.sum(c).alias(c) for c in counts])
    return total.withColumn("complete", F.expr("stated_records = landed_records AND stated_cents = landed_cents"))


def longest_feed_gaps(staged: DataFrame, months: list[tuple[str, int, int]]) -> DataFrame:
    """The longest time without a pickup by each provider in each month that should have some.

    ``months``: the (service, year, month) of the files that were staged. Both ends of the month
    bound a gap as pickups do. Repeated pickup times count once, which leaves at most one row for
    each second of a month.
    """
    spark = staged.sparkSession
    key = ["taxi_type", "src_year", "src_month", "VendorID"]
    first = F.make_date("src_year", "src_month", F.lit(1))
    bounds = [first.cast("timestamp_ntz"), F.add_months(first, 1).cast("timestamp_ntz")]
    files = spark.createDataFrame(months, "taxi_type string, src_year int, src_month int")
    providers = staged.where("VendorID IS NOT NULL").select("taxi_type", "VendorID").distinct()
    ends = files.join(providers, "taxi_type").select(*key, F.explode(F.array(*bounds)).alias("at"))
    pickups = (staged.where(F.col("VendorID").isNotNull() & (F.col("pickup_datetime") >= bounds[0]) & (F.col("pickup_datetime") < bounds[1]))
               .select(*key, F.col("pickup_datetime").alias("at")))
    until = F.lead("at").over(Window.partitionBy(*key).orderBy("at"))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    gaps = pickups.unionByName(ends).distinct().withColumn("until", until).where("until IS NOT NULL")
    longest = F.max(F.struct((micros("until") - micros("at")).alias("length"), (-micros("at")).alias("_first"), "at", "until")).alias("gap")
    return gaps.groupBy(*key).agg(longest).select(
        *key, F.col("gap.at").alias("gap_from"), F.col("gap.until").alias("gap_to"), (F.col("gap.length") / 3.6e9).alias("gap_hours"))


def fare_outliers_by_route(fact: DataFrame) -> DataFrame:
    """Trips charged far more than others between the same two zones, with the usual fare and the limit.

    The limit is the third quartile of the route's fares plus three times the distance between the
    quartiles. Quartiles are fares that were charged, counted by value, so a busy route takes no
    more memory than it has different fares.
    """
    route = ["pickup_location_id", "dropoff_location_id"]
    fare = F.col("fare_amount")
    charged = fact.where((fare > 0) & (fare < float("inf")) & ~F.isnan(fare)).dropna(subset=route)
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY fare_amount)")
    usual = charged.groupBy(*route).agg(share(0.5).alias("usual_fare"), share(0.25).alias("low"), share(0.75).alias("high"))
    limits = usual.select(*route, "usual_fare", (F.col("high") + 3 * (F.col("high") - F.col("low"))).alias("fare_limit"))
    return (charged.join(limits, route).where(fare > F.col("fare_limit") + _HALF_CENT)
            .select("code_trip", "taxi_type", *route, "fare_amount", "usual_fare", "fare_limit"))


def expiring_landed_files(objects: DataFrame, raw: DataFrame, fact: DataFrame, days: int = KEPT_DAYS) -> DataFrame:
    """When each landed monthly file will be deleted, and how many of its trips the fact lacks.

    ``objects``: the listed monthly files (object_path, landed_at, service, year, month); ``raw``:
    all raw trips with their keys. Trips of months that staging skipped count too.
    """
    known = fact.select("code_trip").distinct().withColumn("known", F.lit(1))
    trips = (raw.join(known, "code_trip", "left")
             .groupBy(F.col("taxi_type").alias("service"), F.col("src_year").alias("year"), F.col("src_month").alias("month"))
             .agg(F.count("*").alias("trips"), (F.count("*") - F.count("known")).alias("missing")))
    none: Column = F.lit(0).cast("bigint")
    return (objects.join(trips, ["service", "year", "month"], "left")
            .select("object_path", F.timestamp_add("DAY", F.lit(days), F.col("landed_at")).alias("deleted_at"),
                    F.coalesce("trips", none).alias("trips"), F.coalesce("missing", none).alias("missing")))
