"""Whole texts as numpy arrays of words and word shingles.

A word is a run of characters other than the six ASCII white-space characters, with
A-Z lower-cased.  Words and shingles are compared by 64-bit hashes that are the same
in every process, so they can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Texts are handed to the Python helpers in slices of about this many characters.
SLICE_CHARS = 2_000_000
_SEGMENT_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    lowered = np.arange(256)
    lowered[65:91] += 32
    return mix((lowered + 1).astype(np.uint64) * _GOLDEN)


_CODES = _byte_codes()
_EXACT_CODES = mix((np.arange(256) + 1).astype(np.uint64) * _GOLDEN)
_IS_BLANK = np.arange(256) == 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def lower_codes() -> np.ndarray:
    """The codes of bytes for :func:`runs` by which A-Z equal a-z."""
    return _CODES


def _new_weights(longest: int) -> np.ndarray:
    """An odd multiplier for each place in a word.

    They are unrelated: with the powers of one number, words made by repeated doubling and
    swapping would have equal hashes.
    """
    return mix((np.arange(longest) + 257).astype(np.uint64) * _GOLDEN) | np.uint64(1)


_WEIGHTS = _new_weights(4096)


def _weights(longest: int) -> np.ndarray:
    return _WEIGHTS if longest <= len(_WEIGHTS) else _new_weights(longest)


def _segments(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a long text, cut at spaces only."""
    at = 0
    while len(data) - at > _SEGMENT_BYTES:
        end = at + _SEGMENT_BYTES
        while end < len(data) and data[end] != 32:
            end += 1
        yield at, data[at:end]
        at = end
    yield at, data[at:]


def runs(
    data: np.ndarray, separator: np.ndarray = _IS_SPACE, codes: np.ndarray = _CODES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every run of bytes that ``separator`` doesn't mark."""
    hashes, starts, ends = [], [], []
    for base, part in _segments(data):
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~separator[part]
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[::2], edges[1::2]
        if not len(start):
            continue
        size = end - start
        kept = np.flatnonzero(inside[1:-1])
        first = np.cumsum(size) - size
        place = np.arange(len(kept)) - np.repeat(first, size)
        hashes.append(mix(np.add.reduceat(codes[part[kept]] * _weights(int(size.max()))[place], first)))
        starts.append(start + base)
        ends.append(end + base)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of a text (UTF-8 positions)."""
    return runs(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))


def exact_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`words`, for encoded text and with capitals kept apart."""
    return runs(np.frombuffer(data, np.uint8), _IS_SPACE, _EXACT_CODES)


class RunEncoder:
    """Token ids of texts, for tokenizers that never join what a single space separates.

    Texts are cut at spaces.  ``learn(runs, first)`` gives the ids of some distinct runs, one
    after another, and their number for each; ``first`` marks runs that begin their text.
    For a tokenizer that drops white space and lower-cases (``plain_words``), texts are cut at
    all ASCII white space, and A-Z count as a-z.  Ids of the runs met so far are kept by
    hash, ``limit`` runs at most.
    """

    def __init__(
        self,
        learn: Callable[[list[str], np.ndarray], tuple[np.ndarray, np.ndarray]],
        plain_words: bool = False,
        limit: int = 1_500_000,
    ):
        self._learn, self._limit, self._plain = learn, limit, plain_words
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._starts = self._sizes = np.zeros(0, np.int64)

    def _add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        starts = np.cumsum(sizes) - sizes + len(self._ids)
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._ids = hashes[order], np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, starts])[order]
        self._sizes = np.concatenate([self._sizes, sizes])[order]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        raw = [(text or "").encode("utf-8", "replace") for text in texts]
        data = b" ".join(raw)
        cut = (_IS_SPACE, _CODES) if self._plain else (_IS_BLANK, _EXACT_CODES)
        hashes, starts, ends = runs(np.frombuffer(data, np.uint8), *cut)
        if not len(hashes):
            return [b""] * len(raw)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        begins = np.cumsum(sizes) - sizes
        text_of = np.searchsorted(begins, starts, "right") - 1
        first = (begins[text_of] == starts) & (not self._plain)
        distinct, example, which = np.unique(hashes + first * _GOLDEN, return_index=True, return_inverse=True)
        if len(self._hashes) > self._limit:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self._hashes, assume_unique=True))
        if len(new):
            some = example[new]
            found = [data[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())]
            self._add(distinct[new], *self._learn(found, first[some]))
        known = np.searchsorted(self._hashes, distinct)[which]
        size = self._sizes[known]
        flat = np.repeat(self._starts[known] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        out = self._ids[flat].astype("<u4").tobytes()
        stops = (np.cumsum(np.bincount(text_of, size, len(raw))).astype(np.int64) * 4).tolist()
        return [out[a:b] for a, b in zip([0, *stops], stops)]


def shingles(word_hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in text order; a shorter text is one run."""
    if not len(word_hashes):
        return word_hashes
    size = min(size, len(word_hashes))
    count = len(word_hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * _GOLDEN + word_hashes[k : k + count]
        out ^= out >> np.uint64(29)
    return mix(out)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; empty without words."""
    return np.unique(shingles(words(text)[0], size))


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """``shingle_set`` of each text, with the words of all of them hashed together."""
    raw = [(text or "").encode("utf-8", "replace") for text in texts]
    hashes, starts, _ = runs(np.frombuffer(b" ".join(raw), np.uint8))
    ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
    last = np.searchsorted(starts, ends).tolist()
    found = shingles(hashes, size) if len(hashes) >= size else hashes[:0]
    out = []
    for start, end in zip([0, *last], last):
        long = end - start >= size
        out.append(np.unique(found[start : end - size + 1] if long else shingles(hashes[start:end], size)))
    return out


def slices(batch: pa.RecordBatch, column: str = "text", chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows whose texts hold about ``chars`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // chars
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)
