"""Trip analytics on Spark.

Loads taxi trip records (Parquet tables or comma-joined text lines), cleans them
the way each report requires, and publishes monthly, hourly and daily reports as
DataFrames or CSV folders.  Every step is a DataFrame-to-DataFrame function built
from Spark's built-in column expressions, so Catalyst can push filters into the
scan, prune columns and plan partial aggregation before each shuffle.
"""

__all__ = ["schema"]
