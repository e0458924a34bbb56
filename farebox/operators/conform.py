"""Schema conformance, service tag, timestamp renames, trip key and the fact projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import conform_cast, trip_key
from farebox.schemas import FACT_COLUMNS, KEY_COLUMNS, ServiceSpec

SOURCE_COLUMNS = ("src_year", "src_month")


def conform(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Cast the declared columns to their declared types in one projection.

    Input columns are matched case-insensitively and take the declared spelling
    (a file's ``Airport_fee`` becomes ``airport_fee``). Output order is the declared
    order, then undeclared columns as they come, then ``src_year`` and ``src_month``.
    A declared column missing from ``df`` raises, because the month cannot be staged.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    cols = []
    for name, target in spec.declared:
        f = by_lower.get(name.lower())
        if f is None:
            raise ValueError(f"{spec.name}: declared column {name!r} is missing")
        cols.append(conform_cast(F.col(f"`{f.name}`"), f.dataType, target, tz).alias(name))
    declared = {n.lower() for n in spec.declared_names} | set(SOURCE_COLUMNS)
    cols += [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in declared]
    cols += [F.col(c) for c in SOURCE_COLUMNS if c in df.columns]
    return df.select(*cols)


def tag_service(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Add ``taxi_type``, the lower-case service tag."""
    return df.withColumn("taxi_type", F.lit(spec.name))


def rename_timestamps(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Rename the feed's pickup/dropoff columns to ``pickup_datetime`` / ``dropoff_datetime``.

    Raises if the feed's columns are absent instead of silently doing nothing.
    """
    missing = [c for c in (spec.pickup_col, spec.dropoff_col) if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: cannot rename absent columns {missing}")
    return df.withColumnsRenamed({spec.pickup_col: "pickup_datetime",
                                  spec.dropoff_col: "dropoff_datetime"})


def add_trip_key(df: DataFrame) -> DataFrame:
    """Add ``code_trip`` over the eight key fields (conformed types, lower-case tag)."""
    return df.withColumn("code_trip", trip_key(*KEY_COLUMNS))


def stage_rows(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Raw feed rows -> staging rows: conform, rename, tag and key, in staging column order.

    Undeclared raw columns are carried after the declared ones.
    """
    df = add_trip_key(tag_service(rename_timestamps(conform(raw, spec), spec), spec))
    first = [c for c in spec.staging_columns if c not in ("taxi_type", "code_trip", *SOURCE_COLUMNS)]
    extra = [c for c in df.columns if c not in spec.staging_columns]
    return df.select(*first, *extra, *SOURCE_COLUMNS, "taxi_type", "code_trip")


def project_fact(staged: DataFrame, spec: ServiceSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape staging rows into the 22 fact columns.

    Codes widen to bigint after hashing; the service label replaces the tag; a
    column the feed does not declare (``airport_fee`` for green, ``trip_type`` for
    yellow) is a typed NULL; ``ehail_fee``, source and undeclared columns drop.
    ``keep`` names staging columns to carry after the fact columns (such as the
    source month, for loads that append month by month).
    """
    have = {c.lower(): c for c in staged.columns}

    def pick(name: str, dtype: str):
        src = have.get(name.lower())
        return F.col(src).cast(dtype) if src else F.lit(None).cast(dtype)

    cols = {
        "code_trip": F.col("code_trip"),
        "taxi_type": F.lit(spec.label),
        "vendor_id": pick("VendorID", "bigint"),
        "pickup_datetime": F.col("pickup_datetime"),
        "dropoff_datetime": F.col("dropoff_datetime"),
        "passenger_count": pick("passenger_count", "bigint"),
        "trip_distance": pick("trip_distance", "double"),
        "ratecodeid": pick("RatecodeID", "bigint"),
        "store_and_fwd_flag": pick("store_and_fwd_flag", "string"),
        "pickup_location_id": pick("PULocationID", "bigint"),
        "dropoff_location_id": pick("DOLocationID", "bigint"),
        "payment_type": pick("payment_type", "bigint"),
        "fare_amount": pick("fare_amount", "double"),
        "extra": pick("extra", "double"),
        "mta_tax": pick("mta_tax", "double"),
        "tip_amount": pick("tip_amount", "double"),
        "tolls_amount": pick("tolls_amount", "double"),
        "improvement_surcharge": pick("improvement_surcharge", "double"),
        "congestion_surcharge": pick("congestion_surcharge", "double"),
        "airport_fee": (pick("airport_fee", "double") if "airport_fee" in spec.declared_names
                        else F.lit(None).cast("double")),
        "total_amount": pick("total_amount", "double"),
        "trip_type": (pick("trip_type", "bigint") if "trip_type" in spec.declared_names
                      else F.lit(None).cast("bigint")),
    }
    return staged.select(*[cols[c].alias(c) for c in FACT_COLUMNS], *keep)


def union_services(*facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Union fact-shaped frames by column name, keeping duplicates, in fact column order."""
    out = None
    for f in facts:
        f = f.select(*FACT_COLUMNS, *keep)
        out = f if out is None else out.unionByName(f)
    return out
