"""farebox: a Spark-native ELT and reporting library for monthly taxi-trip feeds.

Raw monthly batches from differently shaped feeds are conformed to a declared
schema, given a stable 64-bit trip key, staged, loaded insert-only into one
fact table and joined to code and zone dimensions for reports and audits.
Everything runs as DataFrame / Spark SQL plans; no Python UDF is on the hot path.
"""

from farebox.schemas import GREEN, YELLOW, SERVICES, service_spec

__all__ = ["GREEN", "YELLOW", "SERVICES", "service_spec"]
