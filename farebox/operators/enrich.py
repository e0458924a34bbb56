"""Label fact trips with dimension descriptions through broadcast left joins.

Every join is a left join on a unique dimension key, so the fact's row count never
changes; unknown or NULL codes get NULL labels. Dimensions are bounded (the code
tables are literals, the zone table is size-checked before it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.dimensions import (
    ZONE_BROADCAST_ROWS,
    bounded_broadcast,
    dim_payment,
    dim_rate_code,
    dim_store_fwd_flag,
    dim_vendor,
)

ZONE_FIELDS = {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}


def zone_lookup(zones: DataFrame, role: str, fields=("Borough", "Zone", "service_zone")) -> DataFrame:
    """Zone columns renamed for one role (``pickup`` or ``dropoff``), keyed by location id."""
    cols = [F.col("LocationID").cast("bigint").alias(f"__{role}_loc")]
    cols += [F.col(f).alias(f"{role}_{ZONE_FIELDS[f]}") for f in fields]
    return zones.select(*cols)


def with_zone(fact: DataFrame, zones: DataFrame, role: str = "pickup",
              fields=("Borough",), small: bool | None = None) -> DataFrame:
    """Add ``{role}_borough`` / ``{role}_zone`` / ``{role}_service_zone`` to each fact row.

    ``small`` says whether ``zones`` may be broadcast; if it isn't given, its rows are counted.
    """
    lk = zone_lookup(zones, role, fields)
    if small is None:
        lk = bounded_broadcast(lk, ZONE_BROADCAST_ROWS)
    elif small:
        lk = F.broadcast(lk)
    out = fact.join(lk, F.col(f"{role}_location_id") == F.col(f"__{role}_loc"), "left")
    return out.drop(f"__{role}_loc")


def with_codes(fact: DataFrame) -> DataFrame:
    """Add vendor, payment, rate-code and store-and-forward descriptions."""
    spark = fact.sparkSession
    vendor = dim_vendor(spark).select(F.col("VendorID").alias("__vendor"), "vendor_name")
    payment = dim_payment(spark).select(F.col("payment_type").alias("__payment"), "payment_desc")
    rate = dim_rate_code(spark).select(F.col("ratecodeid").alias("__rate"), "rateid_desc")
    flag = dim_store_fwd_flag(spark).select(F.col("payment_type").alias("__flag"),
                                            F.col("payment_desc").alias("store_and_fwd_desc"))
    out = (fact
           .join(F.broadcast(vendor), F.col("vendor_id") == F.col("__vendor"), "left")
           .join(F.broadcast(payment), F.col("payment_type") == F.col("__payment"), "left")
           .join(F.broadcast(rate), F.col("ratecodeid") == F.col("__rate"), "left")
           .join(F.broadcast(flag), F.col("store_and_fwd_flag") == F.col("__flag"), "left"))
    return out.drop("__vendor", "__payment", "__rate", "__flag")


ENRICHED_COLUMNS = [
    "code_trip", "taxi_type", "vendor_id", "pickup_datetime", "total_amount",
    "vendor_name", "payment_desc", "rateid_desc", "store_and_fwd_flag", "store_and_fwd_desc",
    "pickup_borough", "pickup_zone", "pickup_service_zone",
    "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
]


def enrich_trips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Label each fact trip with vendor, payment, rate code, flag and both zones."""
    small = zones.limit(ZONE_BROADCAST_ROWS + 1).count() <= ZONE_BROADCAST_ROWS
    fields = ("Borough", "Zone", "service_zone")
    out = with_codes(fact)
    out = with_zone(out, zones, "pickup", fields, small)
    out = with_zone(out, zones, "dropoff", fields, small)
    return out.select(*ENRICHED_COLUMNS)
