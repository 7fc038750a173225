"""Byte-level BPE: texts to token ids and back, by the ranks of a ``.tiktoken`` file.

Each match of the split pattern is encoded separately and no string is special.  Most
matches are words that recur, so the distinct ones of some thousand texts are merged
together (:mod:`taxilens.llm.pair_merging`).
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from taxilens.llm.pair_merging import PairMerger
from taxilens.llm.texts import RunEncoder, slices

#: White space as Unicode defines it, written out because libraries differ on control characters.
_SPACE = r"\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_WIDE_SPACE = re.compile(r"\s ").search


def _without(texts: list[str], some: list[int]) -> list[str]:
    kept = list(texts)
    for i in some:
        kept[i] = ""
    return kept


class ByteEncoder:
    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = regex.compile(PATTERN).findall
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self._spaced = RunEncoder(self._learn)
        self._merger = PairMerger(left, right, rank, np.arange(len(tokens)))

    def _matches(self, text: str) -> tuple[str, ...]:
        """The matches of the pattern; a word after a space, with or without a full stop, needs no search."""
        if text[:1] == " " and text[-2:-1].isalpha():
            word = text[1:]
            if word.isalpha():
                return (text,)
            if word[-1] in ".," and word[:-1].isalpha():
                return text[:-1], text[-1]
        return tuple(self._split(text))

    def _learn(self, runs: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_parts([run if head else " " + run for run, head in zip(runs, first.tolist())])

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts, one after another, and their number for each."""
        matches = list(map(self._matches, texts))
        raw = "".join(map("".join, matches)).encode("utf-8", "replace")
        pieces = [piece for found in matches for piece in found]
        sizes = np.fromiter((len(piece.encode("utf-8", "replace")) for piece in pieces), np.int64, len(pieces))
        ids, sizes = self._merger.merge(self._byte_ids[np.frombuffer(raw, np.uint8)], sizes)
        owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, matches), np.int64, len(matches)))
        return ids, np.bincount(owner, sizes, len(texts)).astype(np.int64)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of whole texts, as little-endian unsigned 32-bit integers.

        A match never reaches over a space that follows other than white space, so texts
        are cut there and each distinct run is encoded once; a text that ends in a space or
        has white space before one is matched as a whole.
        """
        texts = [text or "" for text in texts]
        whole = [i for i, text in enumerate(texts) if text[-1:] == " " or _WIDE_SPACE(text)]
        out = self._spaced.encode(_without(texts, whole))
        for i in whole:
            out[i] = self._encode_parts([texts[i]])[0].astype("<u4").tobytes()
        return out

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        sizes = self._sizes[tokens]
        shift = self._starts[tokens] - (np.cumsum(sizes) - sizes)
        return self._bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


@functools.lru_cache(maxsize=2)
def byte_encoder(rank_file: str) -> ByteEncoder:
    """One encoder for each file and Python process; later tasks reuse it."""
    return ByteEncoder(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``ids`` (binary, unsigned 32-bit), ``decoded`` (binary).

    A null or empty text has no ids.  Repeated rows and null keys stay; other columns are
    not read.  ``rank_file`` is a path that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(rank_file)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    ["key", "ids", "decoded"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = dict(rows.dtypes)["key"]
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded binary").withColumnRenamed("key", key)


def token_digests(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens, and digests of ids and decoded bytes, of each text: a check of a tokenizer's round trip."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(rank_file)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                        pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string()),
                    ],
                    ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = dict(rows.dtypes)["key"]
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
