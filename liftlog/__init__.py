"""liftlog: strength-training log analytics on Apache Spark.

The library turns paged workout payloads into one row per set, cleans them
with per-exercise statistics (mean imputation, interquartile fences and
z-scores), loads them idempotently into a stored table in batch or as a
stream, and builds dashboard, profiling and data-quality reports.

Every operator takes and returns DataFrames or Columns so that Catalyst plans
the whole job; the library never collects data rows to the driver, only a few
scalars such as run ids and counts.
"""

__version__ = "0.1.0"
