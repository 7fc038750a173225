"""Stretches of a text whose words repeat with a fixed period, such as a line pasted many times.

The words of a text compared with themselves form a table; its diagonal ``q`` compares each
word with the one ``q`` before it.  A run of period ``q`` is a stretch of matches there, so a
diagonal is visited sparsely: the words at every ``q``-th place meet their occurrence ``q``
before.  A long enough run holds three such places, one after another.  Where all three match,
the diagonal becomes active, its matches are counted to both ends, and the run is given out at
once.  Diagonals are visited from the shortest, so the first that gives a stretch is its
smallest period, and places inside a run whose period divides ``q`` need no second look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.texts import exact_words, slices

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def _matches(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words from ``place`` on, going by ``step``, equal the one ``lag`` before them."""
    total, size = 0, 64
    while True:
        count = min(size, len(words) - place if step > 0 else place - lag + 1)
        if count <= 0:
            return total
        if step > 0:
            same = words[place : place + count] == words[place - lag : place - lag + count]
        else:
            same = (words[place - count + 1 : place + 1] == words[place - lag - count + 1 : place - lag + 1])[::-1]
        if not same.all():
            return total + int(np.argmin(same))
        total, place, size = total + count, place + step * count, size * 2


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers, by start, then period.

    A run is a stretch of words with smallest period ``period``, of at least six words and four
    periods, that no neighbouring word extends.  ``longest`` bounds the length of a run where
    that is known.
    """
    runs: dict[tuple[int, int], int] = {}
    table = np.array([[0, 0, 1]])  # start, end and period of the runs found; the first stands for none
    inside = np.zeros(len(words), np.int64)  # the last run found at each place
    for lag in range(1, (longest or len(words)) // LEAST_PERIODS + 1):
        here = words[lag::lag]
        same = here == words[: len(words) - lag : lag]
        hit = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if not len(hit):
            continue
        places = (hit + 1) * lag
        if len(runs):
            starts, ends, periods = table[inside[places]].T
            places = places[(lag % periods != 0) | (places - lag < starts) | (places + 2 * lag >= ends)]
        for part in range(1, 16):  # words between the three places match as well
            if len(places) < 4:
                break
            between = places + part * lag // 8
            places = places[words[between] == words[between - lag]]
        done, new = 0, []
        for place in places.tolist():
            if place < done:
                continue
            done = place + _matches(words, place, lag, 1)
            start = place - lag - _matches(words, place - 1, lag, -1)
            if done - start >= max(LEAST_WORDS, LEAST_PERIODS * lag) and (start, done) not in runs:
                runs[start, done] = lag
                inside[start:done] = len(table) + len(new)
                new.append((start, done, lag))
        if new:
            table = np.concatenate([table, new])
    return sorted((start, end - start, lag) for (start, end), lag in runs.items())


def _runs_of_texts(texts: list[str | None]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text and what is left of it with one period of each run."""
    raw = [(text or "").encode("utf-8", "replace") for text in texts]
    hashes, starts, _ = exact_words(b" ".join(raw))
    ends = np.searchsorted(starts, np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1))
    sizes = np.diff(ends, prepend=0)
    # All texts in one array, with a number of its own between every two of them.
    numbers = np.unique(hashes, return_inverse=True)[1]
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(raw)), sizes)
    joined = -1 - np.arange(len(hashes) + len(raw))
    joined[at] = numbers
    first = ends - sizes + np.arange(len(raw))
    found: list[list[tuple[int, int, int]]] = [[] for _ in raw]
    for start, length, period in find_runs(joined, int(sizes.max(initial=0))):
        text = int(np.searchsorted(first, start, "right")) - 1
        found[text].append((start - int(first[text]), length, period))
    out = []
    for content, runs, size in zip(raw, found, sizes.tolist()):
        words = content.split()
        if runs:
            keep = np.ones(size, bool)
            for start, length, period in runs:
                keep[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(keep).tolist()]
        out.append((runs, b" ".join(words).decode()))
    return out


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``runs`` and ``collapsed``.

    Words are what the six ASCII white-space characters separate, compared exactly and numbered
    from 0.  ``runs`` are structs of ``start``, ``length`` and ``period``, by start, then
    period.  ``collapsed`` joins by one space the words that no run contains after its first
    period.  A null or empty text has no runs and collapses to an empty one.  Repeated rows and
    null keys stay; other columns are not read.
    """
    fields = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _runs_of_texts(part.column("text").to_pylist())
                offsets = np.cumsum([0, *(len(runs) for runs, _ in found)])
                flat = np.array([one for runs, _ in found for one in runs], np.int64).reshape(-1, 3)
                runs = pa.StructArray.from_arrays([pa.array(column.copy()) for column in flat.T], fields)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                        pa.array([collapsed for _, collapsed in found], pa.string()),
                    ],
                    ["key", "runs", "collapsed"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The result of :func:`collapse_runs` in figures, to compare corpora or versions by.

    Besides the other columns: ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (a thousand times the number of periods) of the run with the most
    periods, the first and shortest of equals, null without runs; and digests of all runs and of
    the collapsed text.
    """
    more = F.col("runs")
    by_periods = F.array_sort(
        more,
        lambda a, b: F.when(a["length"] * b["period"] != b["length"] * a["period"], F.sign(b["length"] * a["period"] - a["length"] * b["period"]))
        .when(a["start"] != b["start"], F.sign(a["start"] - b["start"]))
        .otherwise(F.sign(a["period"] - b["period"]))
        .cast("int"),
    )
    lines = F.transform(more, lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (
        collapsed.withColumn("most", F.get(by_periods, F.lit(0)))
        .withColumns(
            {
                "n_runs": F.size("runs").cast("long"),
                "start": F.col("most.start"),
                "length": F.col("most.length"),
                "period": F.col("most.period"),
                "exponent_milli": F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long"),
                "runs_sha256": F.sha2(F.array_join(lines, ""), 256),
                "collapsed_sha256": F.sha2("collapsed", 256),
            }
        )
        .drop("runs", "collapsed", "most")
    )
