"""Token ids of texts by a word-level BPE file of the ``tokenizers`` library.

The file's tokenizer lower-cases, drops white space and never joins what white space
separates, so each word has the same ids wherever it stands.  The distinct words of some
thousand texts are encoded once: words of plain letters by the file's own merge list, in
bulk, all others through the library.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

from taxilens.llm.pair_merging import PairMerger
from taxilens.llm.texts import RunEncoder

_WORD_END = "</w>"
#: A word of Latin letters, and the ASCII punctuation after it.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\[-`{-~]*)").fullmatch


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class WordEncoder:
    """``encode(texts)`` gives the ids of whole texts without special tokens, as unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, merges = model["vocab"], model["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocabulary[a] for a, _ in merges])
        right = np.array([vocabulary[b] for _, b in merges])
        self._merger = PairMerger(left, right, np.arange(len(merges)), [vocabulary[a + b] for a, b in merges])
        self._inside = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        self._last = np.array([vocabulary[c + _WORD_END] for c in byte_characters()], np.int32)

        self.encode = RunEncoder(self._learn, plain_words=True).encode

    def _by_library(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _by_merges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each of some lower-case words of letters."""
        raw = [word.encode() for word in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ids = self._inside[data]
        last = np.cumsum(sizes) - 1
        ids[last] = self._last[data[last]]
        return self._merger.merge(ids, sizes)

    def _learn(self, words: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words.

        Words of Latin letters, alone or before punctuation, are merged in bulk; elsewhere
        lower-casing and composing depend on the library.
        """
        stems: dict[str, int] = {}
        others: dict[str, int] = {"": 0}
        parts = np.zeros((len(words), 2), np.int64)  # a stem, or -1; then one of the others
        for i, word in enumerate(words):
            found = _PLAIN(word)
            if found and len(low := found[1].lower()) == len(found[1]):
                parts[i] = stems.setdefault(low, len(stems)), others.setdefault(found[2], len(others))
            else:
                parts[i] = -1, others.setdefault(word, len(others))
        ids, sizes = self._by_merges(list(stems)) if stems else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        rest = self._by_library(list(others))
        ids = np.concatenate([ids, np.fromiter((x for one in rest for x in one), np.int32)])
        sizes = np.concatenate([sizes, np.fromiter(map(len, rest), np.int64, len(rest))])
        parts[:, 1] += len(stems)
        parts[parts[:, 0] < 0, 0] = len(stems)  # the empty one
        size = sizes[parts]
        starts = (np.cumsum(sizes) - sizes)[parts].ravel()
        flat = size.ravel()
        return ids[np.repeat(starts - (np.cumsum(flat) - flat), flat) + np.arange(flat.sum())], size.sum(1)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python process; later tasks reuse it."""
    return WordEncoder(path)
