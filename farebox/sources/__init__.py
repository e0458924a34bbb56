"""Sources and sinks: raw feeds, the landing manifest, the zone seed, code dimensions
and the warehouse's snapshot tables."""
