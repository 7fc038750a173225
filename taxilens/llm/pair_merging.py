"""Byte-pair merging of many short sequences at once.

Sequences of similar length lie as the rows of a padded matrix.  In each pass every row
merges its leftmost pair of lowest rank, found through a hashed table of pairs, and
closes the gap; finished rows leave the matrix.
"""

from __future__ import annotations

import heapq

import numpy as np

_ID_BITS = np.uint64(21)
_PAD = (1 << 21) - 1
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.int32(2**31 - 1)
#: Longer sequences are merged through a heap, whose cost grows with n log n.
LONGEST_ROW = 512


class PairMerger:
    """Merges by a table of pairs: ``left``, ``right`` -> ``rank``; ``result[rank]`` is the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, result: np.ndarray):
        keys = self._key(np.asarray(left), np.asarray(right))
        keys, first = np.unique(keys, return_index=True)
        ranks = np.asarray(rank, np.int32)[first]
        bits = max(4, int(len(keys) * 3).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self._keys = np.full(1 << bits, _EMPTY)
        self._ranks = np.full(1 << bits, _NONE, np.int32)
        self._result = np.asarray(result, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self._keys[slot] == _EMPTY
            place, who = np.unique(slot[free], return_index=True)
            who = np.flatnonzero(free)[who]
            self._keys[place], self._ranks[place] = keys[who], ranks[who]
            rest = np.ones(len(keys), bool)
            rest[who] = False
            keys, ranks, slot = keys[rest], ranks[rest], (slot[rest] + 1) & self._mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << _ID_BITS) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MULTIPLIER) >> self._shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; a pair that never merges has the largest int32."""
        keys = self._key(left, right).ravel()
        slot = self._slot(keys)
        found = self._keys[slot]
        out = np.where(found == keys, self._ranks[slot], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != _EMPTY))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self._mask
            found = self._keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != _EMPTY)]
        return out.reshape(left.shape)

    def merge(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each of the sequences that lie one after another in ``ids``; returns the same layout."""
        starts = np.cumsum(lengths) - lengths
        merged = np.array(lengths)
        out = np.array(ids, np.int32)  # a merged sequence starts where it did and is no longer
        width, least = 4, 1
        while least < LONGEST_ROW:
            rows = np.flatnonzero((lengths > least) & (lengths <= width))
            for part in np.array_split(rows, max(1, len(rows) * width // 4_000_000)):
                if len(part):
                    self._merge_rows(out, starts[part], lengths[part], width, merged, part)
            least, width = width, width * 2
        for row in np.flatnonzero(lengths > LONGEST_ROW):
            done = self._merge_long(out[starts[row] : starts[row] + lengths[row]].tolist())
            out[starts[row] : starts[row] + len(done)] = done
            merged[row] = len(done)
        keep = np.repeat(starts - (np.cumsum(merged) - merged), merged) + np.arange(merged.sum())
        return out[keep], merged

    def _merge_rows(self, out, starts, lengths, width, merged, rows) -> None:
        columns = np.arange(width)
        inside = columns < lengths[:, None]
        m = np.where(inside, out[np.minimum(starts[:, None] + columns, len(out) - 1)], _PAD)
        ranks = self.ranks(m[:, :-1], m[:, 1:])
        size = lengths.copy()
        while len(m):
            each = np.arange(len(m))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(m), np.int64)
            best = ranks[each, at] if ranks.shape[1] else np.full(len(m), _NONE)
            done = best == _NONE
            if done.any():
                ended = np.flatnonzero(done)
                for k in range(int(size[ended].max())):
                    has = ended[size[ended] > k]
                    out[starts[has] + k] = m[has, k]
                merged[rows[ended]] = size[ended]
                live = ~done
                m, ranks, starts, size, rows, at, best = (x[live] for x in (m, ranks, starts, size, rows, at, best))
                each = np.arange(len(m))
                if not len(m):
                    return
            m[each, at] = self._result[best]
            place = np.arange(m.shape[1] - 1)
            m = np.take_along_axis(m, place + (place > at[:, None]), 1)
            size = size - 1
            place = place[:-1]
            ranks = np.take_along_axis(ranks, place + (place >= at[:, None]), 1)
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                if len(has):
                    ranks[has, side[has]] = self.ranks(m[has, side[has]], m[has, side[has] + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        first = self.ranks(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or ids[i] != left or ids[j] != right:
                continue  # one of the two has merged with another since
            ids[i], ids[j] = int(self._result[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) >= 0:
                    r = int(self.ranks(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if r != _NONE:
                        heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]
