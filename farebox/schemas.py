"""Declared schemas: the two feed specs, the staging and fact layouts, the zone seed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()


@dataclass(frozen=True)
class ServiceSpec:
    """How one feed is conformed, renamed, tagged and labelled in the fact."""

    name: str  # lower-case tag, hashed into the trip key
    label: str  # fact value of taxi_type
    prefix: str  # timestamp column prefix in the raw files
    declared: tuple[tuple[str, T.DataType], ...]  # declared columns in declared order

    @property
    def pickup_col(self) -> str:
        return f"{self.prefix}_pickup_datetime"

    @property
    def dropoff_col(self) -> str:
        return f"{self.prefix}_dropoff_datetime"

    @property
    def declared_names(self) -> list[str]:
        return [n for n, _ in self.declared]

    @property
    def staging_columns(self) -> list[str]:
        renamed = {self.pickup_col: "pickup_datetime", self.dropoff_col: "dropoff_datetime"}
        return [renamed.get(n, n) for n in self.declared_names] + [
            "src_year", "src_month", "taxi_type", "code_trip"]

    @property
    def staging_schema(self) -> T.StructType:
        renamed = {self.pickup_col: "pickup_datetime", self.dropoff_col: "dropoff_datetime"}
        fields = [T.StructField(renamed.get(n, n), t) for n, t in self.declared]
        fields += [T.StructField("src_year", INT), T.StructField("src_month", INT),
                   T.StructField("taxi_type", STRING), T.StructField("code_trip", LONG)]
        return T.StructType(fields)


def _declared(prefix: str, tail: list[tuple[str, T.DataType]]) -> tuple:
    head = [
        ("VendorID", LONG),
        (f"{prefix}_pickup_datetime", TS),
        (f"{prefix}_dropoff_datetime", TS),
        ("passenger_count", INT),
        ("trip_distance", DOUBLE),
        ("RatecodeID", INT),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("payment_type", INT),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("congestion_surcharge", DOUBLE),
    ]
    return tuple(head + tail)


# Green declares 20 columns (with ehail_fee and trip_type), yellow 19 (with airport_fee).
GREEN = ServiceSpec("green", "Green", "lpep",
                    _declared("lpep", [("ehail_fee", DOUBLE), ("trip_type", INT)]))
YELLOW = ServiceSpec("yellow", "Yellow", "tpep", _declared("tpep", [("airport_fee", DOUBLE)]))
SERVICES = {"green": GREEN, "yellow": YELLOW}


def service_spec(service: str) -> ServiceSpec:
    """Resolve a service name, trimmed and case-insensitive; unknown names raise ValueError."""
    key = (service or "").strip().lower()
    if key not in SERVICES:
        raise ValueError(f"unknown service {service!r}; expected one of {sorted(SERVICES)}")
    return SERVICES[key]


# The eight trip fields hashed, in order, into code_trip (staging names).
KEY_COLUMNS = ("VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count",
               "trip_distance", "PULocationID", "DOLocationID", "taxi_type")

# Fact table: 22 columns in this order.
FACT_SCHEMA = T.StructType([
    T.StructField("code_trip", LONG),
    T.StructField("taxi_type", STRING),
    T.StructField("vendor_id", LONG),
    T.StructField("pickup_datetime", TS),
    T.StructField("dropoff_datetime", TS),
    T.StructField("passenger_count", LONG),
    T.StructField("trip_distance", DOUBLE),
    T.StructField("ratecodeid", LONG),
    T.StructField("store_and_fwd_flag", STRING),
    T.StructField("pickup_location_id", LONG),
    T.StructField("dropoff_location_id", LONG),
    T.StructField("payment_type", LONG),
    T.StructField("fare_amount", DOUBLE),
    T.StructField("extra", DOUBLE),
    T.StructField("mta_tax", DOUBLE),
    T.StructField("tip_amount", DOUBLE),
    T.StructField("tolls_amount", DOUBLE),
    T.StructField("improvement_surcharge", DOUBLE),
    T.StructField("congestion_surcharge", DOUBLE),
    T.StructField("airport_fee", DOUBLE),
    T.StructField("total_amount", DOUBLE),
    T.StructField("trip_type", LONG),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The fact is stored partitioned by service label and the first day of the pickup month, with
# the first day of the month whose file brought the row.
FACT_PARTITIONS = ("taxi_type", "pickup_month")
FACT_STORED_SCHEMA = T.StructType(
    FACT_SCHEMA.fields + [T.StructField("source_month", DATE), T.StructField("pickup_month", DATE)])

# Every version of a trip with the time it was valid; ``valid_from`` is its source month.
HISTORY_SCHEMA = T.StructType(FACT_SCHEMA.fields + [
    T.StructField("valid_from", DATE), T.StructField("valid_to", DATE), T.StructField("current", T.BooleanType())])
HISTORY_STORED_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("pickup_month", DATE)])

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", LONG),
    T.StructField("Borough", STRING),
    T.StructField("Zone", STRING),
    T.StructField("service_zone", STRING),
])

# Listing of the raw landing zone, one row per stored object.
MANIFEST_SCHEMA = T.StructType([
    T.StructField("object_path", STRING),
    T.StructField("service", STRING),
    T.StructField("file_year", INT),
    T.StructField("file_month", INT),
    T.StructField("size_bytes", LONG),
    T.StructField("landed_at", TS),
    T.StructField("magic", STRING),
    T.StructField("footer_columns", T.ArrayType(STRING)),
])

PARQUET_MAGIC = "PAR1"
