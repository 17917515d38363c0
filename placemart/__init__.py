"""Spark-native analytics for property sales, energy certificates, places and incidents.

The package stages raw text tables, links sale records to energy certificates
(exact key, then blocked fuzzy best match, then an unmatched remainder),
enriches them with postcode geography, indexes points on a planar hexagonal
grid, aggregates incidents per cell and month, turns survey sheets into an
income series with gap filling and clamped projection, and builds partitioned
Parquet marts with quality reports.  Every job is a Spark DataFrame plan.
"""

from placemart.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
