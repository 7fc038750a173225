"""Find licence notices in texts, word for word or slightly changed.

Texts are cut into overlapping windows, with several window lengths for short and long
notices.  A window and a notice meet when one of their MinHash values agrees.  A notice that
is three quarters present within a window makes up at least a sixth of it, so with 96
values of one row each it is missed with a chance below one in ten million.  Every meeting
is then verified by the share of the notice's shingles that the text holds there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxilens.llm.texts import SHINGLE_WORDS, lower_codes, mix, runs, shingles, slices

BANDS = 96
CONTAINED = 0.75
#: Notices of fewer words are compared by pairs of words, so that a changed word leaves most of them.
SHORT_WORDS, SHORT_SHINGLE = 20, 2
_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
)
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"


def _gnu(name: str, short: str, version: str, *things: str) -> tuple[str, ...]:
    return (
        *(_GNU.format(thing, name, version) for thing in things),
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
        f"This work is licensed under the GNU {name}, version {version}.",
        f"licensed under the GNU {name}, version {version}",
        f"licensed under the GNU {name} v{version}",
        f"GNU {name} Version {version}",
        f"released under the {short}v{version} license",
        f"SPDX-License-Identifier: {short}-{version if '.' in version else version + '.0'}",
    )


# Wordings of common licence notices.  The full texts of these licences hold one of them, too.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.", "released under the Apache 2.0 license",
        "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": ("Released under the MIT License.", "The MIT License (MIT)", "released under the MIT licence", "SPDX-License-Identifier: MIT"),
    "GPL-3.0": _gnu(_GPL, "GPL", "3", "program", "file"),
    "GPL-2.0": _gnu(_GPL, "GPL", "2", "program", "file"),
    "LGPL-3.0": (
        *_gnu(_LGPL, "LGPL", "3", "library", "program"),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
        "General Public License, supplemented by the additional permissions listed below",
    ),
    "LGPL-2.1": _gnu(_LGPL, "LGPL", "2.1", "library", "program"),
    "AGPL-3.0": _gnu(_AGPL, "AGPL", "3", "program", "file"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "released under the ISC License", "SPDX-License-Identifier: ISC",
    ),
    **{
        f"CC-{short}-4.0": (
            f"Licensed under CC {short} 4.0.", f"SPDX-License-Identifier: CC-{short}-4.0",
            f"This work is licensed under a Creative Commons {long} 4.0 International License.",
        )
        for short, long in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    "CC0-1.0": ("SPDX-License-Identifier: CC0-1.0", "CC0 1.0 Universal"),
    "MIT-0": ("SPDX-License-Identifier: MIT-0", "MIT No Attribution"),
    "BSD-2-Clause": "SPDX-License-Identifier: BSD-2-Clause",
    "BSD-3-Clause": "SPDX-License-Identifier: BSD-3-Clause",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0",
    ),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
}
_OTHER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), _OTHER, lower_codes())


class _Notice:
    """The distinct shingles of a notice, and how to tell its copies apart."""

    def __init__(self, name: str, text: str):
        self.words = words = _words(text)[0]
        self.name, self.shingle = name, SHORT_SHINGLE if len(words) < SHORT_WORDS else SHINGLE_WORDS
        self.hashes, first, count = np.unique(shingles(words, self.shingle), return_index=True, return_counts=True)
        self.decisive: list[np.ndarray] = []  # places in ``hashes`` that tell it from each similar notice
        size = len(self.hashes)
        self.order = np.argsort(np.argsort(first))  # as they follow each other in the notice
        self.repeated = count > 1
        self.needed = int(np.ceil(CONTAINED * size))
        # From the end of one sufficient copy to the start of the next, the order falls by this much at least.
        self.fall = 2 * self.needed - 1 - size
        self.step = 1 << int(np.ceil(np.log2(max(size, 1) * 1.25)))  # half a window holds the notice and a quarter more

    def copies(self, places: np.ndarray, which: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """First and last shingle and share of each copy, from all places of the notice's shingles."""
        if len(places) < self.needed:
            return
        apart = np.flatnonzero((np.diff(text_of[places]) != 0) | (np.diff(places) > self.step)) + 1
        cuts = np.array([0, *apart, len(places)])
        # A shingle that the notice repeats has no place of its own in the order: it goes with the one before.
        known = np.maximum.accumulate(np.where(self.repeated[which], 0, np.arange(len(which))))
        falls = np.flatnonzero(-np.diff(self.order[which[known]]) >= self.fall) + 1
        for run in np.flatnonzero(np.diff(cuts) >= self.needed).tolist():
            start, end = int(cuts[run]), int(cuts[run + 1])
            inner = falls[np.searchsorted(falls, start, "right") : np.searchsorted(falls, end)].tolist()
            for low, high in zip([start, *inner], [*inner, end]):
                # A part that suffices is a copy by itself; others count together with the parts before them.
                begin = low if len(np.unique(which[low:high])) >= self.needed else start
                part = which[begin:high]
                held = np.bincount(part, minlength=len(self.hashes))
                share = np.count_nonzero(held) / len(self.hashes)
                if share < CONTAINED or any(2 * np.count_nonzero(held[some]) < len(some) for some in self.decisive):
                    continue
                start = high
                while held[which[begin]] > 1 and not self.repeated[which[begin]]:  # a stray one before the copy
                    held[which[begin]] -= 1
                    begin += 1
                while held[which[high - 1]] > 1 and not self.repeated[which[high - 1]]:
                    held[which[high - 1]] -= 1
                    high -= 1
                first, last = int(places[begin]), int(places[high - 1])
                if last - first < 2 * self.step:
                    yield first, last, share


def _notices(wordings: Mapping[str, str | tuple[str, ...]]) -> list[_Notice]:
    out = [_Notice(name, text) for name, texts in wordings.items() for text in ([texts] if isinstance(texts, str) else texts)]
    for one in out:
        for other in out:
            own = np.flatnonzero(~np.isin(one.hashes, shingles(other.words, one.shingle)))
            if one.name != other.name and 0 < len(own) <= (1 - CONTAINED) * len(one.hashes):
                one.decisive.append(own)
    return out


def _outermost(copies: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Copies without those that lie within a longer notice of another licence that fits as well."""
    out, around = [], []
    for copy in sorted(copies, key=lambda c: (c[1], -c[2])):
        name, first, last, share = copy
        around = [one for one in around if one[2] >= first]
        if not any(one[0] != name and one[2] >= last and one[2] - one[1] > last - first and one[3] >= share for one in around):
            out.append(copy)
        around.append(copy)
    return out


class _Finder:
    def __init__(self, notices: list[_Notice]):
        self.notices = notices
        self.by_step: dict[int, list[int]] = {}
        for i, one in enumerate(self.notices):
            if len(one.hashes):
                self.by_step.setdefault(one.step, []).append(i)

    def find(self, found: np.ndarray, text_of: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(notice, first and last shingle, share) of the notices within some shingles in text order.

        ``text_of`` numbers the text that a shingle lies in; it is -1 for one that reaches over two.
        """
        out = []
        steps = sorted(self.by_step)
        near = {i: np.zeros(-(-len(found) // step) + 2, bool) for step in steps for i in self.by_step[step]}
        for factor in _FACTORS:
            low, at = np.where(text_of >= 0, found * factor, _LARGEST), 1
            for step in steps:
                while at < step:
                    low, at = np.minimum(low[::2], np.append(low[1::2], low[-1:])[: len(low[::2])]), at * 2
                for i in self.by_step[step]:
                    near[i][1:-1] |= low == (self.notices[i].hashes * factor).min()
        for i, hit in near.items():
            one = self.notices[i]
            # A window is a step and the next one: those around a hit are looked through.
            around = np.flatnonzero(hit[1:-1] | hit[:-2] | hit[2:])
            places = (around[:, None] * one.step + np.arange(one.step)).ravel()
            places = places[places < len(found)]
            which = np.minimum(np.searchsorted(one.hashes, found[places]), len(one.hashes) - 1)
            same = (one.hashes[which] == found[places]) & (text_of[places] >= 0)
            out += [(i, *copy) for copy in one.copies(places[same], which[same], text_of)]
        return out


def find_notices(docs: DataFrame, notices: Mapping[str, str | tuple[str, ...]] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice found: key, ``license``, ``start``, ``end`` (code points) and ``contained``.

    Words are runs of letters and digits, without regard to case.  A null or empty text has
    no notices.  Rows that repeat are searched again; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _notices(notices)
        finders = {size: _Finder([one for one in known if one.shingle == size]) for size in (SHORT_SHINGLE, SHINGLE_WORDS)}
        for batch in batches:
            for part in slices(batch, chars=2_000_000):
                texts = [one or "" for one in part.column("text").to_pylist()]
                whole = "\n".join(texts)
                hashes, starts, ends = _words(whole)
                rows: list[tuple] = []
                if len(hashes):
                    raw = whole.encode("utf-8", "replace")
                    borders = np.cumsum([len(one.encode("utf-8", "replace")) + 1 for one in texts])
                    text_of = np.searchsorted(borders, starts, "right")
                    copies = []
                    for size, finder in finders.items():
                        size = min(size, len(hashes))
                        found = shingles(hashes, size)
                        inside = text_of[: len(found)] == text_of[size - 1 :]
                        for notice, first, last, share in finder.find(found, np.where(inside, text_of[: len(found)], -1)):
                            copies.append((finder.notices[notice].name, first, last + size - 1, share))
                    # Several wordings of a licence can meet in one place: the longest counts.
                    kept: list[tuple[str, int, int, float]] = []
                    for copy in sorted(copies):
                        if kept and kept[-1][0] == copy[0] and copy[1] <= kept[-1][2]:
                            kept[-1] = max(kept[-1], copy, key=lambda c: (c[2] - c[1], c[3]))
                        else:
                            kept.append(copy)
                    for name, first, last, share in _outermost(kept):
                        a, b = int(starts[first]), int(ends[last])
                        row = int(text_of[first])
                        begin = int(borders[row - 1]) if row else 0
                        start = len(raw[begin:a].decode())
                        rows.append((row, name, start, start + len(raw[a:b].decode()), share))
                rows = sorted(rows)
                columns = [*zip(*rows)] or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                        pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.float64()),
                    ],
                    ["key", "license", "start", "end", "contained"],
                )

    picked = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = dict(picked.dtypes)["key"]
    schema = f"key {kind}, license string, start bigint, end bigint, contained double"
    return picked.mapInArrow(run, schema).withColumnRenamed("key", key)
