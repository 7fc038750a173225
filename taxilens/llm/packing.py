"""Pack tokenized documents into training sequences of one length, nearly without padding.

Each task packs the documents of its own input, block by block, so nothing is shuffled:

1. A document of a window or more fills whole windows; its rest joins the short documents.
2. The short pieces are counted by length class.  Every way to fill a window with at most
   four pieces is a column; non-negative least squares finds how often to use each column
   so that the counts are met.
3. The repeat counts are rounded down and their windows filled.
4. What is left is packed greedily, longest first, and the gaps of all windows are closed
   by cutting pieces.  The last open window of a task is cut at powers of two, which need
   no padding.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taxilens.llm.texts import slices
from taxilens.llm.word_bpe import word_encoder

WINDOW = 4096
END_OF_TEXT = 2
CLASSES = 64
PIECES_PER_WINDOW = 4
#: Tokens that a task gathers before it packs them.
BLOCK_TOKENS = 1_000_000

Piece = tuple[int, int, int]  # document, start, length


@functools.lru_cache(maxsize=4)
def combinations(total: int = CLASSES, pieces: int = PIECES_PER_WINDOW) -> np.ndarray:
    """Every way to write ``total`` as a sum of at most ``pieces`` classes; a column counts its classes."""

    def ways(rest: int, largest: int, left: int) -> Iterator[list[int]]:
        if not rest:
            yield []
        elif left:
            for first in range(min(rest, largest), (rest + left - 1) // left - 1, -1):
                for more in ways(rest - first, first, left - 1):
                    yield [first, *more]

    found = list(ways(total, total, pieces))
    out = np.zeros((total, len(found)))
    for column, way in enumerate(found):
        for size in way:
            out[size - 1, column] += 1
    return out


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[best] = True
        while True:
            columns = np.flatnonzero(used)
            trial = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if not len(trial) or trial.min() > 0:
                x[:] = 0
                x[columns] = trial
                break
            low = trial <= 0
            old = x[columns]
            step = (old[low] / np.maximum(old[low] - trial[low], 1e-300)).min()
            x[columns] = np.maximum(old + step * (trial - old), 0)
            x[columns[low & (x[columns] <= 1e-12)]] = 0
            dropped = used & (x <= 1e-12)
            if not dropped.any():
                dropped[columns[trial.argmin()]] = True
            used &= ~dropped
            x[dropped] = 0
    return x


def pack_block(lengths: np.ndarray, window: int = WINDOW) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows filled to the last token, and the pieces left over, which hold less than a window."""
    full: list[list[Piece]] = []
    by_class: list[list[Piece]] = [[] for _ in range(CLASSES)]
    unit = -(-window // CLASSES)
    for doc, length in enumerate(lengths.tolist()):
        full.extend([(doc, start, window)] for start in range(0, length - window + 1, window))
        if rest := length % window:
            by_class[-(-rest // unit) - 1].append((doc, length - rest, rest))
    ways = combinations()
    repeats = np.floor(nonnegative_least_squares(ways, np.array([len(c) for c in by_class], float)) + 1e-6).astype(int)
    planned: list[list[Piece]] = []
    for column in np.flatnonzero(repeats):
        sizes = np.repeat(np.arange(CLASSES), ways[:, column].astype(int)).tolist()
        for _ in range(repeats[column]):
            if any(len(by_class[k]) < sizes.count(k) for k in set(sizes)):
                break
            planned.append([by_class[k].pop() for k in sizes])
    rest = [piece for pieces in by_class for piece in pieces]  # shortest class first
    while True:
        if planned:
            pieces = planned.pop()
            gap = window - sum(p[2] for p in pieces)
        else:
            pieces, gap = [], window
        while gap and rest:
            doc, start, length = rest.pop()
            take = min(gap, length)
            pieces.append((doc, start, take))
            if take < length:
                rest.append((doc, start + take, length - take))
            gap -= take
        if not gap:
            full.append(pieces)
        elif planned:
            rest = pieces  # nothing is left to close gaps: this window's pieces do it
        else:
            return full, pieces


def powers_of_two(pieces: Iterable[Piece]) -> list[list[Piece]]:
    """Cut pieces into sequences whose lengths are the powers of two of their total, largest first."""
    rest = list(pieces)[::-1]
    total, out = sum(p[2] for p in rest), []
    for bit in range(total.bit_length() - 1, -1, -1):
        if gap := total & (1 << bit):
            out.append([])
            while gap:
                doc, start, length = rest.pop()
                take = min(gap, length)
                out[-1].append((doc, start, take))
                if take < length:
                    rest.append((doc, start + take, length - take))
                gap -= take
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids.

    A document is its token ids and one end token, so a null or empty text is one token.
    Every id lies in exactly one piece.  Repeated rows are packed as often as they occur;
    null keys stay; other columns are not read; an empty table gives no rows.  Sequence ids
    are unique; they depend on how the input is split into tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        block: list[tuple[object, bytes, int, int]] = []  # key, ids from a start on, that start, all tokens

        def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(8)]
            for pieces in sequences:
                offset = 0
                for doc, start, length in pieces:
                    name, ids, first, tokens = block[doc]
                    part = ids[4 * start : 4 * (start + length)]
                    values = (name, first + start, length, zlib.crc32(part), tokens, sequence, offset, part)
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += length
                sequence += 1
                if len(columns[0]) >= 5_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names)
                    columns = [[] for _ in range(8)]
            if columns[0]:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names)

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal block
            full, rest = pack_block(np.array([len(ids) // 4 for _, ids, _, _ in block], np.int64))
            yield from rows(full + powers_of_two(rest) if last else full)
            block = [
                (block[doc][0], block[doc][1][4 * start : 4 * (start + length)], block[doc][2] + start, block[doc][3])
                for doc, start, length in rest
            ]

        gathered, types = 0, None
        names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            types = [batch.schema.field("key").type, *[pa.int64()] * 6, pa.binary()]
            for part in slices(batch):
                for name, ids in zip(part.column("key").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    block.append((name, ids + end, 0, len(ids) // 4 + 1))
                    gathered += len(ids) // 4 + 1
                if gathered >= BLOCK_TOKENS:
                    yield from flush(False)
                    gathered = 0
        if block:
            yield from flush(True)

    picked = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = dict(picked.dtypes)["key"]
    schema = (
        f"key {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids binary"
    )
    return picked.mapInArrow(run, schema).withColumnRenamed("key", key)
