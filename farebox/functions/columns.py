"""Reusable column expressions.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import KEY_COLUMNS


def conform_cast(col: Column, source: T.DataType, target: T.DataType,
                 session_tz: str = "UTC") -> Column:
    """Cast ``col`` from ``source`` to ``target`` without ever failing the job.

    ``try_cast`` turns unrepresentable values (NaN, infinities, out-of-range numbers,
    unparsable text) into NULL and truncates fractions toward zero, whatever the
    session's ANSI setting. Zoned timestamps are read as their UTC wall clock so the
    trip key does not depend on the session time zone.
    """
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.TimestampType):
        # Counted from the epoch: the session's wall clock shows one hour twice when clocks go back.
        micros = F.unix_micros(col)
        return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))
    if source == target:
        return col
    return col.try_cast(target)


def trip_key(*cols: str) -> Column:
    """The 64-bit trip key: XXH64 chained over the non-NULL key fields from seed 42.

    Must be applied to conformed types (int hashes differently from long), before
    widening and with the lower-case service tag.
    """
    return F.xxhash64(*[F.col(c) for c in (cols or KEY_COLUMNS)])


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date (NULL stays NULL)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def duration_minutes(start: str = "pickup_datetime", end: str = "dropoff_datetime") -> Column:
    """Trip duration in minutes (negative when the dropoff precedes the pickup)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(60_000_000.0)


def flag_class(col: str | Column) -> Column:
    """Classify a store-and-forward flag: 'Y', 'N', or NULL when missing or unreadable."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c.isin("Y", "N"), c)
