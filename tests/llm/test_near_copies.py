"""Near copies in large families of similar texts, against all pairs; words are made up."""

from __future__ import annotations

import random

import pytest

from taxilens.llm import near_copies


def _groups(texts):
    """Component of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    least = list(range(len(texts)))

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(a & b)
            if shared and 100 * shared >= 75 * (len(a) + len(b) - shared):
                one, other = sorted((find(i), find(j)))
                least[other] = one
    return [find(i) for i in range(len(texts))]


def _family(pick, base, count, edits):
    """Copies of a text with some words changed; some are copies of copies."""
    made = [base]
    for _ in range(count):
        words = list(pick.choice([base, base, made[-1]]))
        for _ in range(edits(pick)):
            words[pick.randrange(len(words))] = f"w{pick.randrange(5000)}"
        made.append(words[: pick.choice([len(words)] * 9 + [len(words) - 12])])
    return made[1:]


@pytest.mark.parametrize("least_edits", [0, 5])
def test_large_families_equal_all_pairs(spark, monkeypatch, least_edits):
    pick = random.Random(least_edits)
    # Most pairs of the first family lie just below the threshold.  The second family shares half of its text.
    base = [f"a{i}" for i in range(150)]
    rows = _family(pick, base, 300, lambda r: least_edits + r.randrange(5))
    rows += _family(pick, base[:75] + [f"b{i}" for i in range(70)], 80, lambda r: r.randrange(9))
    rows += [[f"c{pick.randrange(9)}" for _ in range(30)] for _ in range(50)]
    texts = [" ".join(words) for words in rows]
    texts += texts[:3]
    pick.shuffle(texts)
    monkeypatch.setattr(near_copies, "CENTRE_SETS", 50)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(spark, docs).collect()}
    want = _groups(texts)
    assert len(set(want)) > 60
    assert [found[i] for i in range(len(texts))] == want


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + " more"), (3, None), (4, ""), (None, text), (None, text), (5, "short"), (6, "short"), (6, "other")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, component_id string")
    kept = near_copies.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(1, text), (3, None), (4, ""), (None, text), (5, "short")], key=str
    )
    assert near_copies.keep_one_of_each(spark, docs.limit(0)).count() == 0


def test_texts_are_compared_in_one_python_process_a_task(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "other words"), (None, text)], "id bigint, text string")
    pairs = spark.createDataFrame([(2, 1), (3, 1)], "a bigint, b bigint")
    linked = near_copies.linked_pairs(docs, pairs)
    assert [tuple(row) for row in linked.collect()] == [(2, 1)]
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_texts_of_sizes_that_rule_out_a_link_are_not_compared(spark, monkeypatch):
    passage = " ".join(f"word{i}" for i in range(40))
    long = passage + " " + " ".join(f"more{i}" for i in range(300))
    docs = spark.createDataFrame([(1, passage), (2, long), (3, long + " end")], "doc_id bigint, text string")
    compared, real = set(), near_copies.linked_pairs

    def recorded(docs, pairs):
        compared.update((row["a"], row["b"]) for row in pairs.collect())
        return real(docs, pairs)

    monkeypatch.setattr(near_copies, "linked_pairs", recorded)
    found = {row["doc_id"]: row["component_id"] for row in near_copies.near_copy_groups(spark, docs).collect()}
    assert found == {1: 1, 2: 2, 3: 2}
    assert {tuple(sorted(pair)) for pair in compared} == {(2, 3)}


def test_documents_without_copies_are_not_shuffled(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, 7), (2, text + " more", 7), (3, "other words", 7), (None, "no key", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bits int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_copies.keep_one_of_each(spark, docs)
        assert {row["doc_id"] for row in kept.collect()} == {1, 3, None}
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in plan.splitlines())
