"""DataFrame -> DataFrame operators: conformance, keys, fact shaping, deltas, enrichment."""
