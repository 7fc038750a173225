"""Zone label lookups; adaptive execution picks the join from the lookup's real size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_zone_columns(
    df: DataFrame,
    zones: DataFrame,
    id_column: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join lookup columns onto ``df`` by ``id_column``; unknown ids keep their row.

    ``columns`` maps a lookup column (``label``, ``borough`` ...) to its output name.
    The lookup must hold one row per ``location_id`` (see ``zone_lookup``).
    """
    side = zones.select(
        F.col("location_id").alias("__zone_id"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    joined = df.join(side, F.col(id_column) == F.col("__zone_id"), "left")
    return joined.drop("__zone_id")
