"""Long-to-wide reshaping for the CSV reports, with fixed column sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_ranked_groups(
    long_df: DataFrame,
    key: str,
    rank_column: str,
    k: int,
    fields: list[tuple[str, str]],
) -> DataFrame:
    """One row per ``key`` with ``k`` groups of columns, group ``i`` from rank ``i + 1``.

    ``fields`` lists ``(source column, output pattern)`` pairs; the pattern holds
    ``{i}``.  Ranks a key lacks give nulls.  Each value is picked with a conditional
    ``max`` so the output schema is fixed and no pivot-discovery job runs.
    """
    picks = []
    for i in range(k):
        for source, pattern in fields:
            picks.append(F.max(F.when(F.col(rank_column) == i + 1, F.col(source))).alias(pattern.format(i=i)))
    return long_df.groupBy(key).agg(*picks)


def spread_map(df: DataFrame, map_column: str, keys: list[int], pattern: str, default: float = 0.0) -> DataFrame:
    """Replace a sparse map with one column per key, absent keys as ``default``.

    The projection is handed to Spark as one list of SQL expressions, so building a
    few hundred columns costs one call instead of one round trip per column.
    """
    others = [f"`{c}`" for c in df.columns if c != map_column]
    spread = [
        f"coalesce(try_element_at(`{map_column}`, CAST({int(k)} AS BIGINT)), CAST({float(default)!r} AS DOUBLE)) AS `{pattern.format(id=k)}`"
        for k in keys
    ]
    return df.selectExpr(*others, *spread)
