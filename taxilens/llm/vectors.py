"""Vectors dealt to cells around pivots, and cells to groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pivots are chosen among this many vectors, the first by a hash of their id.
PIVOT_SAMPLE = 4_000
PIVOTS = 32
#: Vectors of a cell that are compared in one group; larger cells are split by a hash of the id.
GROUP_ROWS = 6_000


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of doubles) for each length among the vectors; incomplete or empty vectors are left out."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.array(pc.fill_null(pc.list_value_length(column), 0))
    flat = pc.list_flatten(column)
    values = np.asarray(pc.fill_null(flat.cast(pa.float64()), float("nan")))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        whole = np.isfinite(matrix).all(1)
        if whole.any():
            yield rows[whole], matrix[whole]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame, prepare) -> np.ndarray:
    """Far-apart vectors of a bounded sample, of the sample's most common length."""
    sample = vectors.where("vector IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    found = [prepare(matrix) for _, matrix in matrices(sample.column("vector"))]
    found = [m for m in found if len(m)]
    if not found:
        return np.zeros((1, 1))
    points = max(found, key=len)
    chosen, nearest = [0], distances(points, points[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(points)) and nearest.max() > 1e-9:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def in_cells(vectors: DataFrame, pivots: np.ndarray, prepare, as_given: bool = False) -> DataFrame:
    """``id``, ``vector`` (prepared, doubles), ``size``, ``cell`` (nearest pivot) and ``distance`` to it.

    Vectors of another length than the pivots' share one cell a length, around the origin.
    With ``as_given`` vectors stay as they are, still to be prepared: floats take half the room of doubles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("vector")):
                keep = prepare(matrix, True)
                rows, points = rows[keep], prepare(matrix)
                if not len(rows):
                    continue
                size = points.shape[1]
                around = pivots if size == pivots.shape[1] else np.zeros((1, size))
                away = distances(points, around)
                cell = away.argmin(1)
                if as_given:
                    vector = batch.column("vector").take(pa.array(rows))
                else:
                    vector = pa.ListArray.from_arrays(np.arange(0, points.size + 1, size, dtype=np.int32), points.ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows)), vector,
                        pa.array(np.full(len(rows), size, np.int32)), pa.array(cell.astype(np.int32)), pa.array(away.min(1)),
                    ],
                    ["id", "vector", "size", "cell", "distance"],
                )

    kinds = dict(vectors.dtypes)
    kind = kinds["vector"] if as_given else "array<double>"
    return vectors.mapInArrow(run, f"id {kinds['id']}, vector {kind}, size int, cell int, distance double")


def stacked(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
