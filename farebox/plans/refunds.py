"""Takes refunded trips out of the fact, together with their refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import month_start
from farebox.plans.changes import KEY, replace_keys, rows_with_keys
from farebox.plans.warehouse import Warehouse
from farebox.schemas import FACT_COLUMNS, FACT_STORED_SCHEMA
from farebox.sources import ledger

MONEY = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
         "congestion_surcharge", "airport_fee", "total_amount")
#: Equal rows that one step of writing them out again holds at once.
_AT_ONCE = 10_000
#: Keys of up to this many refunds are broadcast (some 100 MB, and 500 MB in the memory of an executor). It happens once for
#: each settlement, so there can be more of them than in a load, and the trips of the fact stay where they are.
BROADCAST_REFUNDS = 10_000_000


def _is_refund() -> Column:
    return (F.col("total_amount") < 0) & ~F.isnan("total_amount")


def with_sign_turned(rows: DataFrame) -> DataFrame:
    """``rows`` with the opposite sign in every money column, as a refund has; zeros stay zeros."""
    return rows.withColumns({c: F.lit(0.0) - F.col(c) for c in MONEY})


def _copies(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says."""
    blocks = rows.where(F.col(times) > 0).withColumn("_at", F.explode(F.sequence(F.lit(1), times, F.lit(_AT_ONCE))))
    one_by_one = F.explode(F.sequence("_at", F.least(F.col("_at") + _AT_ONCE - 1, F.col(times))))
    return blocks.withColumn("_copy", one_by_one)


def unsettled(held: DataFrame, refunds: DataFrame) -> DataFrame:
    """What is left of the fact rows ``held`` once each refund has cancelled one trip.

    Refunds are the rows of ``refunds`` and those of ``held`` with a negative total. One cancels a
    trip that has the opposite amounts and is equal otherwise; nulls and NaN match their like.
    Equal trips are counted, not compared with each other. Those of the earliest files go first.
    Refunds that cancel nothing stay if the fact has them. A total of zero, null or NaN takes no part.
    """
    takes_part = F.coalesce((F.col("total_amount") != 0) & ~F.isnan("total_amount"), F.lit(False))
    sides = held.where(takes_part).withColumns({"_refund": _is_refund(), "_held": F.lit(1)})
    arriving = refunds.where(_is_refund()).withColumns({"_refund": F.lit(True), "_held": F.lit(0)})
    # Amounts as the trip has them, so that a trip and its refund fall into one group.
    turned = {c: F.when(F.col("_refund"), 0.0 - F.col(c)).otherwise(F.col(c)) for c in MONEY}
    counted = (sides.unionByName(arriving, allowMissingColumns=True).withColumns(turned)
               .groupBy(*FACT_COLUMNS, "source_month", "_refund").agg(F.count("*").alias("_rows"), F.sum("_held").alias("_in_fact")))
    # From here on, a trip has a row for each source month and side, however many copies it had.
    alike = Window.partitionBy(*FACT_COLUMNS)
    before = alike.orderBy("_refund", "source_month").rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("_refund"), F.sum(F.when(F.col("_refund"), F.col("_in_fact"))).over(before)).otherwise(F.sum("_in_fact").over(before))
    counted = counted.withColumns({
        "_trips": F.coalesce(F.sum(F.when(~F.col("_refund"), F.col("_rows"))).over(alike), F.lit(0)),
        "_refunds": F.coalesce(F.sum(F.when(F.col("_refund"), F.col("_rows"))).over(alike), F.lit(0)),
        "_known": F.coalesce(F.sum(F.when(F.col("_refund"), F.col("_in_fact"))).over(alike), F.lit(0)),
        "_before": F.coalesce(own, F.lit(0))})
    stay = F.greatest(F.col("_refunds") - F.col("_trips"), F.lit(0))
    gone = F.when(F.col("_refund"), F.greatest(F.col("_known") - stay, F.lit(0))).otherwise(F.col("_refunds"))
    left = counted.withColumn("_left", F.col("_in_fact") - F.least(F.greatest(gone - F.col("_before"), F.lit(0)), F.col("_in_fact")))
    back = {c: F.when(F.col("_refund"), 0.0 - F.col(c)).otherwise(F.col(c)) for c in MONEY}
    rows = _copies(left, "_left").withColumns({**back, "pickup_month": month_start("pickup_datetime")})
    columns = FACT_STORED_SCHEMA.fieldNames()
    return rows.select(*columns).unionByName(held.where(~takes_part).select(*columns))


def settle_refunds(spark: SparkSession, wh: Warehouse, refunds: DataFrame, load: str) -> int:
    """Settle fact-shaped ``refunds``, and those that the fact already has, against its trips.

    Only partitions that hold a refunded trip are written again. Running a ``load`` twice changes nothing.
    """
    if ledger.committed(spark, wh.fact, load):
        return 0
    known = wh.read_fact(spark).where(_is_refund())
    keys = refunds.select(*FACT_COLUMNS).unionByName(known)
    held = rows_with_keys(spark, wh.fact, FACT_STORED_SCHEMA, keys, BROADCAST_REFUNDS)
    return replace_keys(wh.fact, FACT_STORED_SCHEMA, load, keys, unsettled(held, refunds), held, broadcast_keys=BROADCAST_REFUNDS)
