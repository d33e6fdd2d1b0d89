"""plumeline: Spark jobs for an air-quality sensor fleet.

Minute readings and wind records are landed from the vendor's two endpoints,
parsed, guarded and merged by key into day-partitioned stores; rolled up into
labelled, calibrated sensor-hours; archived day by day; and published as
small dashboard extracts. Every job is a DataFrame plan: Spark partitions,
shuffles and optimises the work, and nothing but tiny summaries reaches the
driver.
"""

from plumeline.config import RunConfig

__all__ = ["RunConfig"]
