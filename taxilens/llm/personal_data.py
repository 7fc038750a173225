"""Find personal data in whole texts with weakly supervised labelers.

Strict patterns give the base spans: e-mail addresses, IPv4 addresses, payment cards and
international phone numbers.  Looser forms (a phone number without its country, an address
with "(at)", a shorter card, IPv6) are only candidates.  Three labelers vote on every
candidate: the pattern it matched, a gazetteer of endings and prefixes, and the words
before it.  Expectation-maximisation estimates from the votes of the whole corpus how
reliable each labeler is; the resulting probabilities train a classifier on the votes and on
what no labeler looks at: the span's length, its neighbouring characters and the digits around
it.  The classifier decides which loose candidates are spans too.  Base spans always stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.texts import slices

KINDS = ("email", "ip", "card", "phone")
STRICT, LOOSE, REJECTED = 0, 1, 2
#: A loose candidate is a span from this probability on.
ACCEPT = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_LOOSE_FORMS = (
    (0, "at", re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)+")),
    (1, ":", re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")),
    (3, "", re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")),
)
_DIGIT = re.compile("[0-9]").search

# What speaks for and against each kind in the 40 characters before a candidate.
_FOR = tuple(
    re.compile(words, re.I).search
    for words in (
        r"\b(e-?mail|mail|contact|write to|reach)\b",
        r"\b(ip|host|server|address|client|login)\b",
        r"\b(card|visa|mastercard|amex|credit|debit|payment)\b",
        r"\b(phone|tel|telephone|call|mobile|cell|fax|whatsapp|contact)\b",
    )
)
_AGAINST = re.compile(r"\b(version|release|section|isbn|order|invoice|ref|figure|table|chapter|page)\b", re.I).search
# Endings of mail domains and first digits of payment cards in common use.
_ENDINGS = frozenset("com org net edu gov io co info biz de fr es it nl uk us eu ch at be pt pl se no dk fi ca au".split())
_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "22", "23", "24", "25", "26", "27")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long runs of letters cost nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            last = found.end()
        at = text.find("@", max(last, at + 1))


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, form) of every candidate, by kind and start; positions are code points."""
    found: list[tuple[int, int, int, int]] = [(0, start, end, STRICT) for start, end in _emails(text)]
    if _DIGIT(text):
        for m in _IP(text):
            fits = all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))
            found.append((1, *m.span(), STRICT if fits else REJECTED))
        for m in _CARD(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])):
                right = len(digits) <= 19 and passes_luhn(digits)
                form = REJECTED if not right else STRICT if len(digits) >= 16 else LOOSE
                found.append((2, *m.span(), form))
        if "+" in text:
            for m in _PHONE(text):
                found.append((3, *m.span(), STRICT if 8 <= len(_digits(m[0])) <= 15 else REJECTED))
    strict = sorted((start, end) for _, start, end, form in found if form == STRICT)
    for kind, mark, pattern in _LOOSE_FORMS:
        if mark in text and (kind == 0 or _DIGIT(text)):
            found.extend((kind, *m.span(), LOOSE) for m in pattern.finditer(text))
    # How far the strict spans up to each one reach: enough to see whether one of them overlaps.
    starts, reach = [start for start, _ in strict], [*accumulate((end for _, end in strict), max)]
    kept, loose_end = [], 0
    for one in sorted(found, key=lambda c: c[1]):
        if one[3] == LOOSE:
            before = bisect_left(starts, one[2])
            if one[1] < loose_end or (before and one[1] < reach[before - 1]):
                continue
            loose_end = one[2]
        kept.append(one)
    return sorted(kept)


def _gazetteer(kind: int, found: str) -> int:
    if kind == 0:
        return 1 if re.split(r"[.\])\s]+", found)[-1].lower() in _ENDINGS else -1
    if kind == 1:
        return -1 if found.startswith(("0.", "10.", "127.", "192.168.", "255.")) else 1
    digits = _digits(found)
    if kind == 2:
        return 1 if digits.startswith(_ISSUERS) else -1
    return -1 if len(set(digits)) < 3 else 1


def votes(text: str, kind: int, start: int, end: int, form: int) -> tuple[int, int, int, int]:
    """Kind and the votes (1 for, -1 against, 0 none) of pattern, gazetteer and context."""
    before = text[max(0, start - 40) : start]
    context = 1 if _FOR[kind](before) else -1 if _AGAINST(before) else 0
    return kind, (1, 0, -1)[form], _gazetteer(kind, text[start:end]), context


def _beside(character: str) -> int:
    return 0 if not character or character.isspace() else 2 if character.isalnum() else 1


def traits(text: str, start: int, end: int) -> tuple[int, int, int, int]:
    """What stands before and after a span (0 space, 1 sign, 2 letter), its length in eights, and whether digits surround it."""
    before, after = text[max(0, start - 12) : start], text[end : end + 12]
    return _beside(before[-1:]), _beside(after[:1]), min(3, (end - start) // 8), int(len(_digits(before + after)) >= 6)


#: Values that each column of a pattern (kind, three votes, four traits) can take.
_VALUES = ((0, 1, 2, 3), (-1, 1), (-1, 1), (-1, 1), (1, 2), (1, 2), (1, 2, 3), (1,))


def _inputs(patterns: np.ndarray) -> np.ndarray:
    return np.column_stack([patterns[:, k] == value for k, values in enumerate(_VALUES) for value in values]).astype(float)


@dataclass
class SpanModel:
    """A logistic classifier of spans by their votes and traits; without weights it accepts none."""

    weights: np.ndarray | None = None
    reliability: np.ndarray | None = None
    known: dict[tuple[int, ...], float] = field(default_factory=dict)  # scores of the patterns met so far

    def score(self, pattern: tuple[int, ...]) -> float:
        """The probability that a candidate with this pattern is personal data."""
        if self.weights is None:
            return 0.0
        if pattern not in self.known:
            self.known[pattern] = float(_probability(_inputs(np.array([pattern])) @ self.weights)[0])
        return self.known[pattern]

    def spans(self, text: str | None) -> list[tuple[int, int, int, bool, float]]:
        """(kind, start, end, base, score) of the spans of a text, by kind and start."""
        out = []
        for kind, start, end, form in candidates(text or ""):
            if form != REJECTED:
                score = self.score(votes(text, kind, start, end, form) + traits(text, start, end))
                if form == STRICT or score >= ACCEPT:
                    out.append((kind, start, end, form == STRICT, score))
        return out


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability of personal data for each vote pattern, and P(vote | class) of each labeler, by EM."""
    given = patterns[:, 1:] + 1
    truth = 1 / (1 + np.exp(-2.0 * patterns[:, 1:].sum(1)))
    table = np.zeros((2, given.shape[1], 3))
    for _ in range(steps):
        weight = np.stack([(1 - truth) * counts, truth * counts])
        for labeler in range(given.shape[1]):
            for vote in range(3):
                table[:, labeler, vote] = weight[:, given[:, labeler] == vote].sum(1) + 1
        table /= table.sum(2, keepdims=True)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        likely = np.log(prior)[:, None] + sum(np.log(table[:, k, given[:, k]]) for k in range(given.shape[1]))
        truth = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return truth, table


def _train(patterns: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic span classifier, fitted to the estimated truth."""
    x = _inputs(patterns)
    weights = np.zeros(x.shape[1])
    share = counts / counts.sum()
    for _ in range(30):
        p = _probability(x @ weights)
        slope = x.T @ (share * (truth - p)) - 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def fit_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Estimate labelers and classifier from every candidate of the corpus.

    Only the counts of the distinct patterns of votes and traits reach the driver: 7,776 rows
    at most.  Without candidates the model adds no spans.
    """
    names = ["kind", "pattern", "gazetteer", "context", "before", "after", "length", "digits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for one in batch.column(0).to_pylist():
                if one:
                    counts.update(votes(one, *found) + traits(one, *found[1:3]) for found in candidates(one))
        columns = [*zip(*counts)] or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int32()) for c in columns), pa.array(list(counts.values()), pa.int64())],
            [*names, "n"],
        )

    found = docs.select(text).mapInArrow(run, ", ".join(f"{name} int" for name in names) + ", n bigint")
    rows = sorted(map(tuple, found.groupBy(names).agg(F.sum("n")).collect()))
    if not rows:
        return SpanModel()
    patterns, counts = np.array([row[:-1] for row in rows]), np.array([row[-1] for row in rows], float)
    voted, which = np.unique(patterns[:, :4], axis=0, return_inverse=True)
    which = which.ravel()
    truth, reliability = _estimate(voted, np.bincount(which, counts))
    return SpanModel(_train(patterns, counts, truth[which]), reliability)


def find_spans(docs: DataFrame, model: SpanModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``spans``, an array of kind, start, end, base and score.

    Spans are ordered by kind (e-mail, ip, card, phone), then start.  Positions count code
    points and the end is exclusive.  A null or empty text has no spans.  Repeated rows and
    null keys stay; other columns are not read.
    """
    struct = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("score", pa.float64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                spans = [
                    [dict(zip(("kind", "start", "end", "base", "score"), (KINDS[s[0]], *s[1:]))) for s in model.spans(one)]
                    for one in part.column("text").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(spans, pa.list_(struct))], ["key", "spans"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = dict(rows.dtypes)["key"]
    schema = f"key {kind}, spans array<struct<kind:string,start:int,end:int,base:boolean,score:double>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def span_digest(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of the base spans by kind, a SHA-256 of them, and all spans as ``kind:start:end`` text."""
    base = F.filter("spans", lambda s: s["base"])

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(key, *map(number, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets; null texts stay null."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        out = []
        for one in texts:
            if one is not None:
                parts, last = [], 0
                for kind, start, end, *_ in sorted(model.spans(one), key=lambda s: s[1]):
                    if end > last:
                        parts += [one[last : max(last, start)], f"[{KINDS[kind].upper()}]"]
                        last = end
                one = "".join([*parts, one[last:]])
            out.append(one)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, hide(docs[text]))
