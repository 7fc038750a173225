"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text into tokens that cover all of its bytes.  Where a token of each
ends at the same byte, one group of tokens ends; tokens of one group are linked.

Groups are found by pointer jumping: every token points to the farthest-right token of the
other tokenizer that it overlaps, and successors are doubled until each token points to the
last one of its group.  Neither tokenizer lets a token reach over a space that follows other
than white space, so texts are cut there and each distinct piece is aligned once for many texts.

How firmly two tokens belong together is counted over the whole corpus: the number of texts
in which they are linked.  Texts are dealt to blocks; a block's distinct links are joined with
the corpus's counts, instead of every text's.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilens.llm.components import saved
from taxilens.llm.texts import slices
from taxilens.llm.word_bpe import byte_characters

#: Texts of a block hold about this many characters together.
BLOCK_CHARS = 8_000_000
#: A task remembers the alignment of pieces of this many characters together.
REMEMBERED_CHARS = 8_000_000

_AFTER_SPACE = re.compile(r"\s ").search
_CUTS = re.compile(r"(?<!\s) ").split


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of all ranges, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the last token of B in its group.

    ``ends_a`` and ``ends_b`` are the tokens' end bytes in one text, whose last byte ends both.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)  # the token of B over the last byte of each token of A
    over_b = np.searchsorted(ends_a, ends_b)
    closes = ends_a[over_b] == ends_b
    successor = np.concatenate([n + over_a, np.where(closes, n + np.arange(len(ends_b)), over_b)])
    while True:
        doubled = successor[successor]
        if np.array_equal(doubled, successor):
            return successor[:n] - n, successor[n:] - n
        successor = doubled


class Aligner:
    """Aligns byte-level BPE (a ``tokenizers`` file) with a ``sentencepiece`` model."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
        self._bytes = Tokenizer.from_file(byte_file)
        self._bytes.encode_special_tokens = True
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        byte_of = {character: bytes([b]) for b, character in enumerate(byte_characters())}
        self._token_a = [b""] * self._bytes.get_vocab_size()
        for token, number in self._bytes.get_vocab(with_added_tokens=False).items():
            self._token_a[number] = b"".join(map(byte_of.__getitem__, token))
        self.size_b = self._pieces.get_piece_size()
        self._token_b = [self._piece_bytes(i) for i in range(self.size_b)]
        self._size_a, self._size_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self._token_a, self._token_b))
        self._forget()

    def _piece_bytes(self, number: int) -> bytes:
        piece = self._pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self._known, self._texts, self._chars = _Numbers(), [], 0
        #: For each piece: tokens of A and B, groups, links, and whether its bytes are kept.
        self._figures = np.zeros((0, 5), np.int64)
        self._pairs, self._times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._starts = self._counts = np.zeros(0, np.int64)

    def _tokens(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Tokens of each piece with its space, and whether both give its bytes."""
        a = [found.ids for found in self._bytes.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]
        b = self._pieces.encode(pieces, num_threads=1)
        for i in (i for i, piece in enumerate(pieces) if not piece):  # a text's last space, alone
            b[i] = [self._pieces.piece_to_id("▁")]

        def same(some: range) -> bool:
            raw = " ".join(["", *(pieces[i] for i in some)]).encode("utf-8", "replace")
            return all(
                b"".join([table[x] for i in some for x in found[i]]) == raw for table, found in ((self._token_a, a), (self._token_b, b))
            )

        everything = range(len(pieces))
        if same(everything):
            return a, b, np.ones(len(pieces), bool)
        kept = np.array([same(range(i, i + 1)) for i in everything])
        for i in np.flatnonzero(~kept).tolist():
            a[i], b[i] = [], []
        return a, b, kept

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, all of them in one run of pointer jumping."""
        a, b, kept = self._tokens(pieces)
        n = len(pieces)
        ids, owner = [], []
        for found in (a, b):
            sizes = np.fromiter(map(len, found), np.int64, n)
            ids.append(np.fromiter((x for one in found for x in one), np.int64, sizes.sum()))
            owner.append(np.repeat(np.arange(n), sizes))
        (a, b), (owner_a, owner_b) = ids, owner
        group_a, group_b = group_ends(np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b]))
        ends = np.unique(group_b)
        group_a, group_b = np.searchsorted(ends, group_a), np.searchsorted(ends, group_b)
        owner_of = owner_b[ends]

        # The groups as text: A's tokens before B's in each, with the sign that follows each token.
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate([group_a, group_b])))
        of_b = order >= len(a)
        group = np.concatenate([group_a, group_b])[order]
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        turn = np.append(of_b[1:] != of_b[:-1], True)[: len(group)] & ~last
        sign = np.where(last, 2, turn.astype(int))
        final = np.append(owner_of[1:] != owner_of[:-1], True)[: len(ends)]
        sign[np.flatnonzero(last)[final]] = 3
        written = "".join([str(x) + ",|;\n"[s] for x, s in zip(np.concatenate([a, b])[order].tolist(), sign.tolist())])
        lines = iter(written.split("\n"))
        self._texts += [next(lines) if good else "" for good in kept.tolist()]

        # Links of each group: its distinct tokens of A with those of B.
        code_a, times_a = np.unique(group_a * len(self._token_a) + a, return_counts=True)
        code_b, times_b = np.unique(group_b * self.size_b + b, return_counts=True)
        in_group = np.bincount(code_b // self.size_b, minlength=len(ends))
        first = np.cumsum(in_group) - in_group
        group = code_a // len(self._token_a)
        with_b = _spread(first[group], in_group[group])
        times = np.repeat(times_a, in_group[group]) * times_b[with_b]
        pairs = np.repeat(code_a % len(self._token_a), in_group[group]) * self.size_b + code_b[with_b] % self.size_b
        of_piece = owner_of[np.repeat(group, in_group[group])]
        counts = np.bincount(of_piece, minlength=n)
        self._starts = np.concatenate([self._starts, np.cumsum(counts) - counts + len(self._pairs)])
        self._counts = np.concatenate([self._counts, counts])
        self._pairs, self._times = np.concatenate([self._pairs, pairs]), np.concatenate([self._times, times])
        links = np.bincount(of_piece, times, n).astype(np.int64)
        figures = [np.bincount(x, minlength=n) for x in (owner_a, owner_b, owner_of)]
        self._figures = np.concatenate([self._figures, np.stack([*figures, links, kept], 1)])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Figures (tokens of A, of B, groups, links) and groups of each text; its distinct links.

        Links come as the number of each text's, then their codes (A's id times the size of
        B's vocabulary, plus B's id) and how often each occurs.  A text has no tokens if it is
        null or empty, or if one of the tokenizers doesn't keep its bytes.
        """
        if self._chars > REMEMBERED_CHARS:
            self._forget()
        numbers, sizes, before = [], [], len(self._known)
        for text in texts:
            text = text or ""
            if text[:1] == " " or _AFTER_SPACE(text):
                pieces = _CUTS(" " + text)[1:]
            else:
                pieces = text.split(" ") if text else []
            numbers += map(self._known.__getitem__, pieces)
            sizes.append(len(pieces))
        if len(self._known) > before:
            new = list(self._known)[before:]
            self._chars += sum(map(len, new)) + 8 * len(new)
            self._learn(new)
        numbers, sizes = np.array(numbers, np.int64), np.array(sizes, np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        lost = np.bincount(owner, 1 - self._figures[numbers, 4], len(texts)) > 0
        stay = ~lost[owner]
        figures = np.stack([np.bincount(owner[stay], self._figures[numbers[stay], k], len(texts)) for k in range(4)], 1)
        groups, at, names = [], 0, numbers.tolist()
        for size, without in zip(sizes.tolist(), lost.tolist()):
            groups.append("" if without else ";".join([self._texts[k] for k in names[at : at + size]]))
            at += size

        found, often = np.unique(owner[stay] * len(self._known) + numbers[stay], return_counts=True)
        owner, piece = found // max(len(self._known), 1), found % max(len(self._known), 1)
        count = self._counts[piece]
        place = _spread(self._starts[piece], count)
        span = len(self._token_a) * self.size_b
        code = np.repeat(owner, count) * span + self._pairs[place]
        order = np.argsort(code, kind="stable")
        times = (np.repeat(often, count) * self._times[place])[order]
        code = code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
        times = np.add.reduceat(times, first) if len(first) else times
        code = code[first]
        return figures.astype(np.int64), groups, np.bincount(code // span, minlength=len(texts)), code % span, times


@functools.lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for each pair of files and Python process; later tasks reuse it."""
    return Aligner(byte_file, piece_file)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``groups``, such as ``11,12|7;13|8,9``.

    Groups are in text order, A's tokens before B's.  ``groups`` is empty where a text is null
    or empty, or where one of the tokenizers doesn't keep its bytes.  Repeated rows and null
    keys stay; other columns are not read.  Both files are paths that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_file, piece_file)
        for batch in batches:
            for part in slices(batch):
                groups = tool.align(part.column("text").to_pylist())[1]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(groups, pa.string())], ["key", "groups"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, groups string").withColumnRenamed("key", key)


def _links_by_text(rows: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Figures, the groups' digest and the distinct links of each text, dealt to blocks."""
    schema = (
        f"block bigint, key {dict(rows.dtypes)['key']}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, pairs array<bigint>, times array<int>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_file, piece_file)
        block, chars = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                figures, groups, sizes, pairs, times = tool.align(texts)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(texts), block)),
                        part.column("key"),
                        *map(pa.array, figures.T.copy()),
                        pa.array(digests, pa.string()),
                        pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                        pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                    ],
                    ["block", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )
                chars += sum(len(text or "") for text in texts)
                if chars > BLOCK_CHARS:
                    block, chars = block + 1, 0

    return rows.mapInArrow(run, schema)


def _weighed(left: pa.Table, right: pa.Table) -> pa.Table:
    """The texts of one block with the corpus's counts of their links."""
    pairs, n, best = (right.column(name).to_numpy() for name in ("pair", "n", "best"))
    order = np.argsort(pairs)
    links = left.column("pairs").combine_chunks()
    times = left.column("times").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(left.num_rows), links.value_lengths().to_numpy(zero_copy_only=False))
    at = order[np.searchsorted(pairs, links.flatten().to_numpy(zero_copy_only=False), sorter=order)] if len(owner) else owner
    sums = np.zeros((2, left.num_rows), np.int64)
    np.add.at(sums[0], owner, times * best[at])
    np.add.at(sums[1], owner, times * n[at])
    figures = left.select(["key", "n_a", "n_b", "n_groups", "n_links"])
    figures = figures.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))
    return figures.append_column("groups_sha256", left.column("groups_sha256"))


def alignment_strength(
    spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How well the tokens of each text agree with the corpus's usual alignment.

    One row per row of ``docs``: its key, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens in one group), ``n_best`` (links that no other link of the
    same token of A outnumbers in the corpus), ``count_sum`` (the number of texts that hold a
    link, summed over the links) and ``groups_sha256`` (of ``groups`` in :func:`align_texts`,
    empty without tokens).  Texts without tokens have zeros.  Repeated rows count as texts of
    their own; null keys stay; other columns are not read.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    texts = saved(spark, _links_by_text(rows, byte_file, piece_file), "alignment")
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()

    in_blocks = saved(
        spark, texts.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")), "links"
    )
    counts = saved(spark, in_blocks.groupBy("pair").agg(F.sum("n").alias("n")), "counts")
    token = F.floor(F.col("pair") / size_b)
    highest = counts.groupBy(token.alias("a")).agg(F.max("n").alias("most"))
    rated = counts.withColumn("a", token).join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    known = in_blocks.select("block", "pair").join(rated, "pair")

    schema = (
        f"key {dict(rows.dtypes)['key']}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "n_best bigint, count_sum bigint, groups_sha256 string"
    )
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_weighed, schema).withColumnRenamed("key", key)
