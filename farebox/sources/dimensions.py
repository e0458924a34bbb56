"""The five dimensions joined to the fact.

The four code dimensions are fixed literal tables; the zone dimension is the zone
seed unchanged. All are tiny and bounded by construction, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import ZONE_SCHEMA

# Vendor codes and names.
VENDORS = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
]

# Payment type codes and descriptions.
PAYMENTS = [
    (0, "Flex Fare trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Rate codes and descriptions; 99 is an explicit code, not a stand-in for NULL.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Null/unknown"),
]

# Store-and-forward flags and descriptions.
STORE_FWD_FLAGS = [
    ("Y", "Store and forward trip"),
    ("N", "Not a store and forward trip"),
]


def dim_vendor(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENDORS, "VendorID bigint, vendor_name string")


def dim_payment(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PAYMENTS, "payment_type bigint, payment_desc string")


def dim_rate_code(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATE_CODES, "ratecodeid bigint, rateid_desc string")


def dim_store_fwd_flag(spark: SparkSession) -> DataFrame:
    """Flag dimension; its columns keep their historical names payment_type / payment_desc."""
    return spark.createDataFrame(STORE_FWD_FLAGS, "payment_type string, payment_desc string")


def dim_location(zones: DataFrame) -> DataFrame:
    """The zone dimension: the seed's four columns, values unchanged."""
    return zones.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA.fields])


# Largest zone table that is broadcast; the lookup has one row per taxi zone.
ZONE_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and the optimizer picks a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
