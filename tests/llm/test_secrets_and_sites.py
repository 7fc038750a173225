"""Scanning texts for secrets without labels, and judging documents by their sites; all keys are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import pytest

from taxilens.llm import quality, secrets

PLAIN = ["the key is under the mat", "a token of thanks", "card 4111111111111111 on file", "see some/long/path/of_plain_words here", "", None]


def _docs(spark, texts):
    rows = [(i, text, "web", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, secret string")


def _made_up(i):
    return hashlib.sha256(str(i).encode()).hexdigest()


def test_secrets_of_formats_that_the_forest_was_not_shown(spark):
    shown = [f'api token = "{_made_up(i)[:40]}" for run {i}' for i in range(60)]
    # Mixed case and signs: no finding of this kind is labelled.
    other = [f"password = {_made_up(i)[:9].upper()}!{_made_up(i)[9:20]}%z" for i in range(5)]
    texts = shown + PLAIN * 12 + other
    found = secrets.scan_secrets(spark, _docs(spark, texts)).collect()
    by_text = {row["doc_id"] for row in found}
    assert by_text == {i for i, text in enumerate(texts) if text in shown + other}
    assert all(texts[row["doc_id"]][row["start"] :].startswith(row["secret"]) for row in found)


@pytest.mark.parametrize("texts, count", [([], 0), (PLAIN, 0), ([None, ""], 0), ([f"token: {_made_up(1)}"], 1)])
def test_scan_without_both_kinds_of_findings(spark, texts, count):
    found = secrets.scan_secrets(spark, _docs(spark, texts)).collect()
    assert [row["probability"] for row in found] == [1.0] * count


def test_a_document_is_judged_by_the_others_of_its_site(spark):
    # Two documents with the classifier's odds 0 and 2 on one site; a third alone on its own.
    model = quality.QualityModel([0.0, 1.0], 0.5, "", 3.0, 2.0)
    rows = spark.createDataFrame([(1, "h", "s", [0.0]), (2, "h", "s", [2.0]), (3, "i", "s", [2.0])], "key int, host string, section string, found array<double>")
    high = 1 / (1 + math.exp(-2))
    sites = spark.createDataFrame(
        [("h", "s", 0.5 + high, 2, 0.5 + high, 2), ("i", "s", high, 1, high, 1)],
        "host string, section string, good double, n int, host_good double, host_n int",
    )
    found = {row["key"]: row for row in quality._score(rows, sites, model).collect()}
    host = (high + 3 * 0.5) / (1 + 3)
    site = (high + 2 * host) / (1 + 2)
    assert found[1]["site_quality"] == pytest.approx(site)
    assert found[1]["quality"] == pytest.approx(site)
    assert found[3]["site_quality"] == pytest.approx(0.5) and found[3]["quality"] == pytest.approx(high)
