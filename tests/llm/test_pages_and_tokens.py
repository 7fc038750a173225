"""Main text, token alignment and periodic runs, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from taxilens.llm import main_text, periodic_runs, texts, token_alignment

ODD = [None, "", " ", "  ", "one", "one", "\n\n", "a  b   c \n d", "foo ", "  foo", "é日本 🙂 don't", "x" * 3000, "▁x", "a\n b\r c", "<|endoftext|> </s>"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, rows):
    # Extra columns with names that operators use themselves; a repeated key.
    rows = [(max(i, 1), text, i, "x") for i, text in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key bigint, block string")


def _groups(text, byte, piece):
    """Groups of a text, cut where tokens of both lists end at the same byte."""
    if "▁" in text or not text:
        return []
    sides = byte.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)
    names = {number: name for name, number in byte.get_vocab().items()}  # one character for each byte
    sizes = [len(names[i]) for i in sides[0]], [1 if piece.is_byte(i) else len(piece.id_to_piece(i).replace("▁", " ").encode()) for i in sides[1]]
    ends = [np.cumsum(size).tolist() for size in sizes]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    out = [([], []) for _ in cuts]
    for k in range(2):
        for token, end in zip(sides[k], ends[k]):
            out[np.searchsorted(cuts, end)][k].append(token)
    return out


def test_alignment_equals_a_walk_over_both_token_lists(spark):
    files = _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")
    byte, piece = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte.encode_special_tokens = True
    pick = random.Random(5)
    rows = [*ODD, *("".join(pick.choice("ab. \n\té日1-xyz") for _ in range(pick.randrange(40))) for _ in range(60))]
    found = [_groups(text or "", byte, piece) for text in rows]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in found]
    count = Counter(pair for one in links for pair in one)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = []
    for i, (groups, own) in enumerate(zip(found, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want.append(
            (
                max(i, 1), sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
                sum(k for pair, k in own.items() if count[pair] == most[pair[0]]), sum(k * count[pair] for pair, k in own.items()),
                hashlib.sha256(text.encode()).hexdigest() if text else "",
            )
        )
    docs = _docs(spark, rows).repartition(3)
    assert sorted(map(tuple, token_alignment.alignment_strength(spark, docs, *files).collect())) == sorted(want)
    assert token_alignment.alignment_strength(spark, docs.limit(0), *files).count() == 0
    only_lost = token_alignment.align_texts(_docs(spark, ["▁x", None]), *files).collect()
    assert [row["groups"] for row in only_lost] == ["", ""]


def _runs(words):
    """Every run, by trying all periods at all places."""
    out = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                out.setdefault((i - q, j), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in out.items())


def test_periodic_runs_equal_brute_force(spark):
    pick = random.Random(9)
    rows = [*ODD, "a b " * 3 + "a b", "a " * 5, "a " * 6, "A a " * 9, "x y z\t" * 40 + "x q", "a b c d e " * 4 + "- " * 7]
    for _ in range(300):
        words = [pick.choice("abcdefgh"[: pick.choice([1, 2, 3, 8])]) for _ in range(pick.randrange(30))]
        at = pick.randrange(len(words) + 1)
        words[at:at] = words[at : at + pick.randrange(9)] * pick.randrange(2, 7)
        rows.append(" ".join(words))
    found = periodic_runs.collapse_runs(_docs(spark, rows)).cache()
    figures = {}
    for row in periodic_runs.run_digests(found).collect():
        figures.setdefault(row["doc_id"], []).append(row)
    for i, row in enumerate(found.collect()):
        words = (rows[i] or "").split()
        runs = _runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        assert row["collapsed"] == " ".join(kept)
        if i > 1:
            (figure,) = figures[i]
            best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
            assert (figure["n_runs"], figure["start"], figure["length"], figure["period"]) == (len(runs), *best)
            assert figure["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
            assert figure["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
    assert periodic_runs.collapse_runs(_docs(spark, ["a"]).limit(0)).count() == 0


def test_words_of_doubled_and_swapped_letters_have_their_own_hashes():
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    hashes = texts.words(f"{one} {other} {one * 8}x{other} {other * 8}x{one}")[0]
    assert len(set(hashes.tolist())) == 4


PROSE = "The river ran past the old mill and it was quiet in the fields for a while."
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{margin: 0}}</style></head><body class="with-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">{PROSE}</div><!-- <p>no</p> -->
CONTENT
<div id="comments"><p>{PROSE}</p></div><form><p>{PROSE}</p></form><aside>{PROSE}</aside>
<script>if (1 < 2) document.write("<p>no</p>")</script><footer>&copy; {PROSE}</footer></body></html>"""


def test_main_text_of_pages_with_and_without_an_article(spark):
    inside = f"<h1>A &amp; B</h1><p>{PROSE}<br>It\n&nbsp;rains.<p>Sh<b>or</b>t.<ul><li><a href='a>b'>Other news</a></ul><p>End &lt;b&gt; 1 < 2</p>"
    text = f"A & B\n{PROSE} It rains.\nShort.\nEnd <b> 1 < 2"
    pages = {
        PAGE.replace("CONTENT", f"<article>{inside}<article><p>{PROSE}</article></article>"): text,
        PAGE.replace("CONTENT", f"<div>{PROSE}</div><main>{inside}</main>"): text,
        PAGE.replace("CONTENT", f"<div class='post'><h2>Old mill</h2><p>{PROSE}<p>Short.<p>{PROSE}</div>"): f"Old mill\n{PROSE}\nShort.\n{PROSE}",
        f"<article><p>{PROSE}</p><p>cut off &am": f"{PROSE}\ncut off &am",
        f"<article><p>{PROSE}</p><p cla": PROSE,
        "<p>Hello <b>wor</b>ld</p>": "Hello world",
        "<nav>Home</nav>": "",
        "<article></article>": "",
        "": "",
        None: "",
    }
    rows = [(i // 2, f"http://{i}", page, "x") for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = main_text.extract_main_text(table)
    assert found.columns == ["page_id", "url", "text"]
    assert {row["url"]: row["text"] for row in found.collect()} == {f"http://{i}": want for i, want in enumerate(pages.values())}
    assert main_text.extract_main_text(table.limit(0)).count() == 0
