"""tidewater: incremental ELT jobs for paged feeds, keyed tables and log streams on Spark.

The package is organised by role:

* ``functions``  Column -> Column helpers (labels, dates, lax JSON coercion).
* ``sources``    readers and writers for landed pages, sheets, snapshots and tables.
* ``operators``  DataFrame -> DataFrame steps: contracts, merges, latest-per-key, models, tests.
* ``streaming``  Structured Streaming jobs with idempotent per-batch outputs.
* ``plans``      whole jobs that read a folder of tables and return a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
