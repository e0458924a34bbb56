"""Model-style analytics over the fact or staged rows: zone PageRank, a fare model
and an hourly demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes
from farebox.sources.dimensions import ZONE_BROADCAST_ROWS, bounded_broadcast


def zone_flow_rank(fact: DataFrame, zones: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                   max_iter: int = 500) -> DataFrame:
    """PageRank of zones in the trip graph (edge weight = trips from pickup to dropoff zone).

    Nodes are the zone ids; zones without out-edges spread their rank evenly. The
    graph is aggregated once from the fact (at most zones² edges); each iteration
    is a broadcast join and a group-by, checkpointed to cut the lineage, and stops
    when no rank moves by more than ``tol``. Only two scalars per iteration reach
    the driver: the largest change and the rank held by dangling zones.
    """
    nodes = bounded_broadcast(zones.select(F.col("LocationID").cast("bigint").alias("id")).distinct(),
                              ZONE_BROADCAST_ROWS)
    n = nodes.count()
    edges = (fact.select(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
                 .join(nodes.withColumnRenamed("id", "src"), "src", "left_semi")
                 .join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
                 .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))).checkpoint()
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    probs = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))).checkpoint()
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out")).checkpoint()
    rank = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    rank = rank.join(F.broadcast(has_out), "id", "left").fillna(False, ["has_out"]).checkpoint()
    dangling = rank.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (rank.select(F.col("id").alias("src"), "rank")
                       .join(F.broadcast(probs), "src")
                       .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = (rank.join(contrib, rank["id"] == contrib["dst"], "left")
                   .select("id", "has_out", F.col("rank").alias("old"),
                           (F.lit((1 - damping) / n) + F.lit(damping) *
                            (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))).alias("rank"))
                   .checkpoint())
        change, dangling = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))),
                                   F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
        rank = new.drop("old")
        if change <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move by {change} after {max_iter} rounds")
    return rank.select(F.col("id").alias("location_id"), "rank")


FARE_FEATURES = ("trip_distance", "minutes", "pickup_hour", "ratecodeid", "pickup_location_id",
                 "dropoff_location_id")

#: Trips in a partition of the training set. A trip takes some 250 bytes there.
TRAINING_ROWS = 500_000


def _fare_rows(staged: DataFrame) -> DataFrame:
    df = staged.where(F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull()
                      & F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
                      & F.col("fare_amount").between(0, 500) & F.col("trip_distance").between(0, 100))
    return df.select(
        "code_trip", "taxi_type", "fare_amount", "trip_distance",
        F.least(F.greatest(duration_minutes(), F.lit(0.0)), F.lit(240.0)).alias("minutes"),
        F.hour("pickup_datetime").cast("double").alias("pickup_hour"),
        F.coalesce(F.col("RatecodeID"), F.lit(0)).cast("double").alias("ratecodeid"),
        F.coalesce(F.col("PULocationID"), F.lit(0)).cast("double").alias("pickup_location_id"),
        F.coalesce(F.col("DOLocationID"), F.lit(0)).cast("double").alias("dropoff_location_id"))


def _in_even_parts(rows: DataFrame, size: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` in partitions of about ``size`` rows; up to ``size`` rows stay as they are."""
    parts = -(-rows.count() // size)
    return rows.repartition(parts) if parts > 1 else rows


def fare_estimate_model(train_staged: DataFrame, score_staged: DataFrame) -> DataFrame:
    """Fit gradient-boosted trees on one period's trips and predict another's fares.

    Features: distance, duration (clipped to 0-240 minutes), pickup hour, rate code
    and both zone ids; training uses trips with a fare of 0-500 and a distance of
    0-100 miles. Training and scoring are distributed MLlib stages. Each round of training
    reads the whole training set again, so its partitions are kept small.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    assembler = VectorAssembler(inputCols=list(FARE_FEATURES), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="fare_amount", predictionCol="predicted_fare",
                       maxIter=40, maxDepth=6, maxBins=300, lossType="absolute", seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(_in_even_parts(_fare_rows(train_staged)))
    scored = model.transform(_fare_rows(score_staged))
    return scored.select("code_trip", "taxi_type", "fare_amount", "predicted_fare")


def demand_forecast(fact: DataFrame, months: list[tuple[str, int, int]]) -> DataFrame:
    """Expected hourly pickups per zone for the month after the last of ``months``, by weekday and hour.

    ``months``: every loaded (service, year, month). The forecast for a (zone, weekday, hour)
    slot is the mean pickups of that slot over all of them: a service's pickups in the slot
    divided by how often the slot occurs in that service's months, summed over services.
    Pickups outside the loaded months (late rows, clock errors) do not count.
    """
    spark = fact.sparkSession
    loaded = (spark.createDataFrame(months, "service string, year int, month int").distinct()
              .select("service", F.make_date("year", "month", F.lit(1)).alias("first")))
    days = loaded.select("service", F.explode(F.sequence("first", F.last_day("first"))).alias("day"))
    occurrences = days.groupBy("service", F.dayofweek("day").alias("day_of_week")).agg(F.count(F.lit(1)).alias("days"))
    trips = (fact.where(F.col("pickup_datetime").isNotNull() & F.col("pickup_location_id").isNotNull())
             .select(F.lower("taxi_type").alias("service"), F.trunc("pickup_datetime", "month").alias("first"),
                     F.col("pickup_location_id").alias("location_id"), F.dayofweek("pickup_datetime").alias("day_of_week"),
                     F.hour("pickup_datetime").alias("pickup_hour"))
             .join(F.broadcast(loaded), ["service", "first"], "left_semi"))
    counts = trips.groupBy("service", "location_id", "day_of_week", "pickup_hour").agg(F.count(F.lit(1)).alias("pickups"))
    year, month = max((y, m) for _, y, m in months)
    return (counts.join(F.broadcast(occurrences), ["service", "day_of_week"])
            .groupBy("location_id", "day_of_week", "pickup_hour").agg(F.sum(F.col("pickups") / F.col("days")).alias("expected_pickups"))
            .select(F.add_months(F.make_date(F.lit(year), F.lit(month), F.lit(1)), 1).alias("forecast_month"), "location_id",
                    F.col("day_of_week").cast("int"), F.col("pickup_hour").cast("int"), "expected_pickups"))
