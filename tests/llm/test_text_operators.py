"""Text operators against libraries and brute force, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time
from collections import defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilens.llm import byte_bpe, licenses, near_copies, packing, personal_data, quality, secrets, sharding

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = "the river runs past old mills and quiet fields where birds rest before the long night comes again to us".split()
ODD = [None, "", " ", "one", "\n\n", "a  b   c \n d", "é日本 🙂 don't", "x" * 3000, "ab " * 2000, "A\tB", "<|endoftext|>"]


def _docs(spark, texts):
    # An extra column with a name that operators use themselves.
    rows = [(i, text, "en" if i % 2 else None, f"src{i % 3}", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, key bigint")


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library(spark):
    with open(_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_texts(_docs(spark, ODD), _file("byte_bpe_multi_50k.tiktoken")).collect():
        text = ODD[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_packing_puts_every_id_in_one_piece(spark):
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    library.encode_special_tokens = True
    texts = [*ODD, *(" ".join(WORDS * k) for k in range(1, 300, 7))]
    rows = packing.pack_documents(_docs(spark, texts), _file("word_bpe_49k.json")).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert row["start"] == len(ids[row["doc_id"]])
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        assert ids[i] == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 4096 and total & (total - 1) == 0


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "two words", "Two WORDS", "two words more"]
    for _ in range(12):
        base = [*rng.choice(WORDS, 60)]
        for _ in range(int(rng.integers(1, 12))):
            copy = list(base)
            for at in rng.integers(0, 60, int(rng.integers(0, 4))):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = [w for w in re.split("[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_copies.near_copy_groups(spark, _docs(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "mail a.b@x.example.com or +1 (375) 555-4393 now", "ip 300.1.1.1 and 10.0.0.255",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "@ a@b @c.d", "é x@y.fr"]
    docs = _docs(spark, texts)
    model = personal_data.fit_span_model(docs)
    rows = personal_data.span_digest(personal_data.find_spans(docs, model)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(0,) * 4, (0,) * 4, (1, 0, 0, 1), (0, 1, 0, 0), (0, 0, 1, 0), (0,) * 4, (1, 0, 0, 0)]
    assert rows[6]["spans"] == "email:2:8"
    hidden = [r["text"] for r in personal_data.redact(docs, model).orderBy("doc_id").collect()]
    assert hidden[0] is None and hidden[2] == "mail [EMAIL] or [PHONE] now"


def _base_spans(text):
    """Strict spans by the plain patterns, without anything that saves time."""

    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found, digits: 16 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found, digits: 8 <= len(digits) <= 15),
    }
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, (pattern, fits) in kinds.items()
        for m in re.finditer(pattern, text)
        if fits(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def test_base_spans_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    # Made-up contacts, whole and broken.
    parts = ["a.b@c.example", "@", "x@y", "10.0.0.1", "1.2.3.400", ".7", "4111 1111 1111 1111", "4111-1111", "+1 (375) 555-4393", "+", " ", " ", "é", "at", "12", "-"]
    texts = ["".join(rng.choice(parts, int(rng.integers(1, 12)))) for _ in range(1500)]
    docs = _docs(spark, texts)
    rows = personal_data.span_digest(personal_data.find_spans(docs, personal_data.fit_span_model(docs))).collect()
    for row in rows:
        base = _base_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest(), texts[row["doc_id"]]
        assert set(base) <= set(row["spans"].split(","))


def test_loose_spans_are_judged_by_their_surroundings(spark):
    # Made-up numbers and addresses.
    known = [f"call me: phone +1 212 555 {n} or mail p{n}@example.com" for n in range(1000, 1200)]
    wrong = [f"see invoice 300.400.{n}.1 and order 111 111 1111" for n in range(200)]
    texts = [*known, *wrong, "phone (212) 555-0187 today", "write to jo (at) example (dot) org"]
    docs = _docs(spark, texts)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_spans(docs, personal_data.fit_span_model(docs)).collect()}
    assert [texts[i][s["start"] : s["end"]] for i in (400, 401) for s in found[i]] == ["(212) 555-0187", "jo (at) example (dot) org"]
    assert not any(s["base"] for i in (400, 401) for s in found[i])
    assert not any(found[i] for i in range(200, 400))


def test_long_texts_full_of_contacts_take_seconds():
    # Made-up contacts, 1 MB of them.
    text = "a@b.example (212) 555-0187 10.0.0.1 x (at) y.org\n" * 20_000
    began = time.process_time()
    assert len(personal_data.candidates(text)) == 80_000
    assert time.process_time() - began < 10


def test_quality_rejects_junk_and_keeps_prose(spark):
    rng = np.random.default_rng(5)
    prose = [" ".join(rng.choice(WORDS, 50)) + "." for _ in range(60)]
    junk = [f"{rng.choice(WORDS).upper()}!! " * 40 for _ in range(20)]
    docs = _docs(spark, [*prose, *junk, None])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 80, 2)] + [(1, None)], "doc_id bigint, quality int")
    model, found = quality.fit_quality(spark, docs, labels)
    kept = {r["doc_id"]: r["keep"] for r in quality.score_measures(spark, found, model).collect()}
    held_out = range(1, 80, 2)
    assert len(kept) == 81 and all(kept[i] == (i < 60) for i in held_out)
    good = quality.keep_good(spark, docs, model)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {key for key, keep in kept.items() if keep}


def test_licences_word_for_word_and_changed(spark):
    notice = licenses.NOTICES["MIT-text"]
    texts = [None, "", "Released under the MIT License.", f"see: {notice.replace('merge', 'join')} end", " ".join(WORDS * 20)]
    rows = {(r["doc_id"], r["license"]): r for r in licenses.find_notices(_docs(spark, texts)).collect()}
    assert set(rows) == {(2, "MIT"), (3, "MIT-text")}
    assert texts[3][rows[3, "MIT-text"]["start"] :].startswith("Permission is hereby")


def test_every_copy_of_a_licence_is_found(spark):
    short, long = "This work is licensed under the GNU General Public License, version 3", licenses.NOTICES["MIT-text"]
    texts = [short, short, *[f"{long} {' '.join(WORDS[:10])}"] * 50, f"{long}\n{long.replace('merge', 'join')} {short} {short}"]
    rows = licenses.find_notices(_docs(spark, texts).coalesce(1)).collect()
    found = sorted((r["doc_id"], r["license"], r["start"]) for r in rows if r["license"] in ("GPL-3.0", "MIT-text"))
    last = len(texts) - 1
    again = texts[last].index(short)
    assert found == [
        (0, "GPL-3.0", 0), (1, "GPL-3.0", 0), *((i, "MIT-text", 0) for i in range(2, last)),
        (last, "GPL-3.0", again), (last, "GPL-3.0", again + len(short) + 1), (last, "MIT-text", 0), (last, "MIT-text", len(long) + 1),
    ]


def test_common_licences_in_several_wordings(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License " \
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        gnu.format("", 3): "GPL-3.0", gnu.format("", 2): "GPL-2.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1",
        gnu.format("Affero ", 3): "AGPL-3.0", "Licensed under the MIT License": "MIT", "It is shared under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This text is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under the ISC License": "ISC",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "SPDX-License-Identifier: MIT-0": "MIT-0", "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
    }
    rows = licenses.find_notices(_docs(spark, list(texts))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == list(enumerate(texts.values()))


def test_secrets_are_told_from_long_words(spark):
    rng = np.random.default_rng(9)
    # Made-up keys.
    keys = ["".join(rng.choice(list("0123456789abcdef"), 32)) for _ in range(60)]
    docs = _docs(spark, [*(f"the token = \"{k}\" is here" for k in keys), *(f"and thenthationinglyrestand{w} was" for w in WORDS * 3), None, ""])
    findings = secrets.find_candidates(docs).withColumn("is_secret", secrets.F.col("doc_id") < 60)
    forest = secrets.train_forest(findings.where("doc_id % 2 = 0"))
    assert {r["secret"] for r in secrets.find_secrets(docs, forest).collect()} == set(keys)


def test_every_occurrence_of_a_secret_has_its_place(spark):
    key = "0123456789abcdef" * 2  # made up
    texts = [f'é token = "{key}" 🙂 token = "{key}"\ntoken = "{key}"', "\x01\x02 " + key, None]
    rows = secrets.find_candidates(_docs(spark, texts)).collect()
    found = sorted((r["doc_id"], r["start"]) for r in rows if r["secret"] == key)
    assert found == [(i, m.start()) for i, text in enumerate(texts[:2]) for m in re.finditer(key, text)]


def test_short_passwords_are_found(spark):
    # Made-up passwords.
    announced = {
        'db_password = "p@ss w0rd!"': "p@ss w0rd!", "PASSWORD: hunter2.": "hunter2", "{'clientSecret': 'x!y'}": "x!y",
        "secret key: a.b$c9": "a.b$c9", "pwd=correct.horse-battery@9 ": "correct.horse-battery@9",
    }
    rng = np.random.default_rng(4)
    known = [f"password = {''.join(rng.choice(list('abcXYZ0189@!$'), 9))}x" for _ in range(40)]
    texts = [*announced, *known, *(f"the key {word} was" for word in WORDS)]
    docs = _docs(spark, texts)
    first, last = len(announced), len(announced) + len(known)
    findings = secrets.find_candidates(docs).where(f"doc_id >= {first}").withColumn("is_secret", secrets.F.col("doc_id") < last)
    rows = secrets.find_secrets(docs.where(f"doc_id < {first}"), secrets.train_forest(findings)).collect()
    assert {texts[r["doc_id"]]: r["secret"] for r in rows} == announced
    assert all(texts[r["doc_id"]].startswith(r["secret"], r["start"]) for r in rows)


def test_shards_fit_their_limit(spark):
    docs = _docs(spark, [None, "", *("x" * (i % 90) for i in range(500)), "y" * 5000])
    rows = sharding.assign_shards(docs, limit=2000).toPandas()
    held = rows.groupby("shard")["bytes"].agg(["sum", "size"])
    assert len(rows) == 503 and ((held["sum"] <= 2000) | (held["size"] == 1)).all()
    same = spark.createDataFrame([(1, "z" * 90)] * 100, "doc_id bigint, text string")
    assert sharding.assign_shards(same, limit=2000).groupBy("shard").agg({"bytes": "sum"}).toPandas().iloc[:, 1].max() <= 2000
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_shards_count_arrays_and_part_a_hot_key(spark, scratch):
    vectors = spark.createDataFrame([(i, [0.5] * 64, ["é"]) for i in range(40)], "doc_id bigint, vector array<double>, names array<string>")
    assert {r["bytes"] for r in sharding.assign_shards(vectors, limit=4000).where("doc_id >= 10").collect()} == {64 * 8 + 6 + 2}
    hot = spark.createDataFrame([(None if i % 3 else i, "z" * (i % 50)) for i in range(3000)], "doc_id bigint, text string")
    rows = sharding.assign_shards(hot, limit=1000).toPandas()
    held = rows.groupby("shard")["bytes"].sum()
    assert len(rows) == 3000 and held.max() <= 1000 and (rows["shard_bytes"] == rows["shard"].map(held)).all()
    docs = _docs(spark, ["x" * 90] * 50).withColumnRenamed("lang", "Shard").withColumn("doc_id", F.expr("nullif(doc_id, 7)"))
    sharding.write_shards(docs, f"{scratch}/shards", limit=1000)
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.columns == [*docs.columns, "shard_"] and sorted(map(str, written.drop("shard_").collect())) == sorted(map(str, docs.collect()))
