"""All pairs of vectors of high cosine similarity, counted and grouped without listing them.

Unit vectors of cosine c lie sqrt(2 - 2c) apart.  Vectors are dealt to cells around pivots,
and small cells share a block.  A cell's vectors go only to the blocks holding a cell that
the covering radii allow them to link with.  Each meeting of two bounded groups builds a
cover tree on either side, whose levels halve the radius, and walks both trees together:
node pairs too far apart are dropped, node pairs that link as a whole are counted as a
whole, and only the rest is compared vector by vector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm import vectors
from taxilens.llm.components import components, saved

COSINE = 0.95
_LEAF, _CHILDREN, _SLACK = 512, 24, 1e-7
#: Cells share blocks until about so many are left: a vector is copied once for each block it meets.
BLOCKS = 8


def _unit(matrix: np.ndarray, which: bool = False) -> np.ndarray:
    """The vectors of length one; with ``which``, the mask of those that have a direction."""
    scale = np.abs(matrix).max(1)
    fine = scale > 0
    if which:
        return fine
    scaled = matrix[fine] / scale[fine, None]
    return scaled / np.sqrt((scaled * scaled).sum(1))[:, None]


@dataclass
class _Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[_Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, reach: float = 1.0) -> _Node:
    """Children lie within half their parent's reach; what fits none of them is one more child."""
    centre = points[rows[0]]
    away = vectors.distances(points[rows], centre[None])[:, 0]
    node = _Node(rows, centre, float(away.max()))
    if len(rows) > _LEAF and node.radius > 1e-6:
        reach = min(reach, node.radius) / 2
        rest = rows
        while len(rest) and len(node.children) < _CHILDREN:
            near = vectors.distances(points[rest], points[rest[:1]])[:, 0] <= reach
            near[0] = True
            node.children.append(cover_tree(points, rest[near], reach))
            rest = rest[~near]
        for part in np.array_split(rest, -(-len(rest) // _LEAF)) if len(rest) else []:
            away = vectors.distances(points[part], points[part[:1]])[:, 0]
            node.children.append(_Node(part, points[part[0]], float(away.max())))
    return node


class _Groups:
    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, members: np.ndarray) -> None:
        first = self.root(int(members[0]))
        for one in members[1:].tolist():
            self.parent[self.root(one)] = first


def count_links(points: np.ndarray, split: int | None, cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each point, and a point of its group, from links between the two sides.

    Points before ``split`` are one side, the others the other; None: links within all points.
    """
    counts, groups = np.zeros(len(points), np.int64), _Groups(len(points))
    limit = float(np.sqrt(2 - 2 * cosine))
    rows = np.arange(len(points))
    left = cover_tree(points, rows if split is None else rows[:split])
    stack = [(left, left if split is None else cover_tree(points, rows[split:]))]
    while stack:
        a, b = stack.pop()
        same = a is b
        between = 0.0 if same else float(np.sqrt(((a.centre - b.centre) ** 2).sum()))
        if between - a.radius - b.radius > limit + _SLACK:
            continue
        if between + a.radius + b.radius < limit - _SLACK:
            counts[a.rows] += len(b.rows) - same
            if not same:
                counts[b.rows] += len(a.rows)
            groups.join(np.concatenate([a.rows, b.rows]))
        elif a.children or b.children:
            if same:
                stack += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
            elif a.children and (a.radius >= b.radius or not b.children):
                stack += [(x, b) for x in a.children]
            else:
                stack += [(a, y) for y in b.children]
        else:
            linked = points[a.rows] @ points[b.rows].T >= cosine
            if same:
                np.fill_diagonal(linked, False)
            if linked.any():
                counts[a.rows] += linked.sum(1)
                if not same:
                    counts[b.rows] += linked.sum(0)
                for row in np.flatnonzero(linked.any(1)):
                    groups.join(np.concatenate([a.rows[row : row + 1], b.rows[linked[row]]]))
    return counts, np.array([groups.root(i) for i in range(len(points))])


def meetings(cover: list[tuple[int, int, int, float]], pivots: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Where each cell's vectors go: ``size, cell``, its block and that block's parts, a block it meets and the parts of that.

    ``cover`` lists each cell's vector length, number, count of vectors and radius.
    """
    room = min(vectors.GROUP_ROWS, -(-sum(n for _, _, n, _ in cover) // BLOCKS))
    block_of, filled, last = {}, [], None
    for size, cell, n, _ in sorted(cover):
        if size != last or filled[-1] + n > room:
            filled.append(0)
        filled[-1] += n
        block_of[size, cell], last = len(filled) - 1, size
    parts = [-(-n // vectors.GROUP_ROWS) for n in filled]
    limit = float(np.sqrt(2 - 2 * COSINE)) + _SLACK
    found = set()
    for size, cell, _, radius in cover:
        for size_, cell_, _, radius_ in cover:
            away = float(np.linalg.norm(pivots[cell] - pivots[cell_])) if size == size_ == pivots.shape[1] else 0.0
            if size == size_ and away - radius - radius_ <= limit:
                own, other = block_of[size, cell], block_of[size, cell_]
                found.add((size, cell, own, parts[own], other, parts[other]))
    return sorted(found)


def vector_groups(spark: SparkSession, table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``table``: key, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of 0.95 or more.  Null and zero vectors, vectors with null or
    non-finite components and vectors of different lengths link with nothing.
    ``component_id`` is the smallest key reachable by links; ``kept`` marks that row.
    Keys are taken to be distinct; a null key has no component.  Other columns are not read.
    """
    rows = table.select(table[key].alias("id"), table[vector].alias("vector"))
    known = rows.where("id IS NOT NULL")
    pivots = vectors.choose_pivots(known, _unit)
    cells = saved(spark, vectors.in_cells(known, pivots, _unit, as_given=True), "cells")
    stats = cells.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
    # Cells are few; which blocks each meets is joined as a table.
    meets = meetings([tuple(r) for r in stats.collect()], pivots) or [(0, 0, 0, 1, 0, 1)]
    meets = F.broadcast(spark.createDataFrame(meets, "size int, cell int, block int, parts long, other int, other_parts long"))
    own = F.struct("block", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    dealt = (
        cells.join(meets, ["size", "cell"])
        .withColumn("own", own)
        .withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)))
        .withColumn("partner", F.struct(F.col("other").alias("block"), F.col("other_part").alias("part")))
        .select(
            "id", "vector", "size", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"),
            (F.col("own") > F.col("partner")).alias("second"),
        )
    )

    def meet(group: pa.Table) -> pa.Table:
        second = np.asarray(group.column("second").combine_chunks())
        order = np.argsort(second, kind="stable")
        low, high = group.column("low")[0], group.column("high")[0]
        split = None if low == high else int((~second).sum())
        ids = group.column("id").take(pa.array(order))
        if split in (0, len(order)):
            return pa.table({"id": ids[:0], "n": pa.array([], pa.int64()), "root": ids[:0]})
        points = vectors.stacked(group.column("vector"))[order]
        for start in range(0, len(points), 1_000):  # in place: a second copy of long vectors would fill the memory
            points[start : start + 1_000] = _unit(points[start : start + 1_000])
        counts, root = count_links(points, split)
        some = np.flatnonzero(counts)
        return pa.table({"id": ids.take(pa.array(some)), "n": counts[some], "root": ids.take(pa.array(root[some]))})

    kind = dict(rows.dtypes)["id"]
    found = saved(spark, dealt.groupBy("size", "low", "high").applyInArrow(meet, f"id {kind}, n bigint, root {kind}"), "met")
    groups = components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    return (
        rows.select("id").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )
