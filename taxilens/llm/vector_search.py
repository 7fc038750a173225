"""Exact top-k search by inner product, through an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, so a cell is a series of
annuli.  The triangle inequality bounds from below how far a query is from any vector of an
annulus, hence from above what it can score there.  A query first searches its own cell.
With those scores it visits the other cells, annuli of the best bound first, and leaves out
every cell and annulus whose bound is below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm import vectors
from taxilens.llm.components import saved

TOP = 5
STEPS = 256
ANNULUS = 512
#: Sums of products below this are exact in doubles.
_EXACT = float(1 << 52)


def _whole(matrix: np.ndarray, which: bool = False) -> np.ndarray:
    """Components as whole 256ths; vectors too long for their products to fit 64 bits are left out."""
    found = np.floor(STEPS * matrix)
    fine = (found * found).sum(1) < float(1 << 62)
    return fine if which else found[fine]


def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact."""
    longest = np.sqrt((queries * queries).sum(1).max() * (points * points).sum(1).max())
    if longest < _EXACT:
        return (queries @ points.T).astype(np.int64)
    return queries.astype(np.int64) @ points.astype(np.int64).T


def search(queries: np.ndarray, names: np.ndarray, least: np.ndarray, points: np.ndarray, ids: np.ndarray, away: np.ndarray, pivot: np.ndarray, top: int = TOP) -> tuple[np.ndarray, ...]:
    """(query number, id, score) of each query's best points, ties to smaller ids.

    ``least``: scores below it are of no use.  ``away``: distance of each point to the pivot.
    """
    order = np.argsort(away, kind="stable")
    from_pivot = vectors.distances(queries, pivot[None])[:, 0]
    square = (queries * queries).sum(1)
    rings = np.array_split(order, -(-len(order) // ANNULUS))
    bounds = np.empty((len(rings), len(queries)))
    for i, ring in enumerate(rings):
        gap = np.maximum(0, np.maximum(away[ring[0]] - from_pivot, from_pivot - away[ring[-1]]) - 1e-6)
        bounds[i] = (square + (points[ring] ** 2).sum(1).max() - gap * gap) / 2 + 1e-6 * (1 + square)
    best = [(np.zeros(0, ids.dtype), np.zeros(0, np.int64))] * len(queries)
    limit = least.astype(float)
    for i in np.argsort(-bounds.max(1), kind="stable"):
        able = np.flatnonzero(bounds[i] >= limit)
        if not len(able):
            continue
        ring = rings[i]
        found = scores(queries[able], points[ring])
        for row, query in enumerate(able.tolist()):
            own = (found[row] >= limit[query]) & (ids[ring] != names[query])
            if own.any():
                name = np.concatenate([best[query][0], ids[ring][own]])
                score = np.concatenate([best[query][1], found[row][own]])
                first = np.lexsort((name, -score))[:top]
                best[query] = name[first], score[first]
                if len(first) == top:
                    limit[query] = max(limit[query], float(score[first[-1]]))
    sizes = [len(name) for name, _ in best]
    return np.repeat(np.arange(len(queries)), sizes), np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best])


def nearest_vectors(
    spark: SparkSession, table: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", top: int = TOP
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the found row's key and ``score``, for the rows that ``is_query`` marks.

    A vector's components count as floor(256 x).  Candidates are all other rows of the same
    length; ties go to the smaller key.  Rows with a null key, and vectors that are null,
    empty or hold null or non-finite components, take no part.  Keys are distinct whole numbers.
    """
    rows = table.select(table[key].alias("id"), table[vector].alias("vector"), is_query.alias("asks")).where("id IS NOT NULL")
    pivots = vectors.choose_pivots(rows, _whole)
    cells = saved(spark, vectors.in_cells(rows, pivots, _whole), "cells")
    asks = saved(spark, cells.join(rows.where("asks").select("id"), "id", "left_semi"), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    stats = cells.groupBy("size", "cell").agg(
        F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"), F.max(square).alias("longest")
    )
    cover = [tuple(row) for row in stats.collect()]  # one row a pivot, and one for each other length
    parts = [(size, cell, -(-n // vectors.GROUP_ROWS)) for size, cell, n, *_ in cover] or [(0, 0, 1)]
    parts = F.broadcast(spark.createDataFrame(parts, "size int, cell int, parts long"))
    count = asks.count()
    # Queries too are dealt to groups, so that no meeting holds them all.
    asked = -(-max(count, 1) // vectors.GROUP_ROWS)
    points = cells.join(parts, ["size", "cell"]).select(
        "size", "cell", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "vector", "distance", F.lit(None).cast("double").alias("least"),
    ).withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))

    def meetings(visits: DataFrame) -> DataFrame:
        """Search each group of points for the queries that visit its cell."""
        queries = visits.join(parts, ["size", "cell"]).select(
            "size", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "id", "vector",
            F.lit(None).cast("double").alias("distance"), "least", F.pmod(F.hash("id"), F.lit(asked)).alias("asked"),
        )

        def meet(group: pa.Table) -> pa.Table:
            is_point = pc.is_valid(group.column("distance"))
            some, asking = group.filter(is_point), group.filter(pc.invert(is_point))
            names = np.asarray(asking.column("id").combine_chunks())
            if not len(some) or not len(asking):
                which, ids, found = (np.zeros(0, np.int64),) * 3
            else:
                points_ = vectors.stacked(some.column("vector"))
                cell = group.column("cell")[0].as_py()
                pivot = pivots[cell] if points_.shape[1] == pivots.shape[1] else np.zeros(points_.shape[1])
                which, ids, found = search(
                    vectors.stacked(asking.column("vector")), names, np.asarray(asking.column("least").combine_chunks()),
                    points_, np.asarray(some.column("id").combine_chunks()), np.asarray(some.column("distance").combine_chunks()), pivot, top,
                )
            return pa.table({"query_id": names[which].astype(np.int64), "id": ids.astype(np.int64), "score": found})

        both = points.unionByName(queries)
        return both.groupBy("size", "cell", "part", "asked").applyInArrow(meet, "query_id bigint, id bigint, score bigint")

    lowest = F.lit(-float(1 << 63))
    first = saved(spark, meetings(asks.withColumn("least", lowest)), "near")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    known = ranked.where(F.col("rank") == top).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))

    centres = spark.createDataFrame(
        [
            (size, cell, float(near), float(far), float(longest), (pivots[cell] if size == pivots.shape[1] else np.zeros(size)).tolist())
            for size, cell, _, near, far, longest in cover
        ],
        "size int, other int, near double, far double, longest double, pivot array<double>",
    )
    away = F.sqrt(F.aggregate(F.zip_with("vector", "pivot", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))
    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("away") - 1e-6, F.col("away") - F.col("far") - 1e-6)
    bound = (F.col("square") + F.col("longest") - gap * gap) / 2 + 1e-6 * (1 + F.col("square"))
    visits = (
        asks.join(known, "id", "left").withColumn("least", F.coalesce("least", lowest)).withColumn("square", square)
        .join(F.broadcast(centres), "size").where("cell != other").withColumn("away", away).where(bound >= F.col("least"))
        .select("size", F.col("other").alias("cell"), "id", "vector", "least")
    )
    return (
        first.union(meetings(visits)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
