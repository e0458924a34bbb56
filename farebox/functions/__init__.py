"""Column expressions shared by operators and reports (all JVM-side built-ins)."""

from farebox.functions.columns import (
    conform_cast,
    duration_minutes,
    flag_class,
    month_start,
    trip_key,
)

__all__ = ["conform_cast", "duration_minutes", "flag_class", "month_start", "trip_key"]
