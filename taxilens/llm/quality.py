"""Score documents by their text and by where they come from.

A logistic classifier on simple measures of the text gives each document's own evidence.
Its probabilities are averaged by host and by section of a host, and each average is
shrunk towards the level above it: a section towards its host, a host towards the whole
corpus.  How strongly is estimated from the data (empirical Bayes), so a site with few
documents says little and one with many speaks for itself.  A document's score adds both
on the log-odds scale.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from taxilens.session import work_folder

#: About this many labelled documents at most, chosen by a hash of their key, train the classifier.
MAX_TRAINING_ROWS = 20_000
#: A document is dropped when its probability of being good is below this.
KEEP_FROM = 0.5
MEASURES = ("length", "letters", "upper", "digits", "spaces", "symbols", "bars", "distinct", "word_length", "repeats")


def _measure(text: str | None) -> list[float]:
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    counts, size = np.bincount(data, minlength=256), len(data)
    upper, lower = counts[65:91].sum(), counts[97:123].sum() + counts[128:].sum()
    digits, spaces, bars = counts[48:58].sum(), counts[[9, 10, 13, 32]].sum(), counts[ord("|")]
    marks = size - upper - lower - digits - spaces - counts[[ord(c) for c in ".,"]].sum()
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(words))),
        (upper + lower) / size,
        upper / max(1, upper + lower),
        digits / size,
        spaces / size,
        marks / size,
        bars / len(words),
        len(set(words)) / len(words) ** 0.8,
        min(len(text) / len(words), 50.0),
        repeats / len(words),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def measures(texts: pd.Series) -> pd.Series:
    """The measures of whole texts; all zero for a null, empty or blank text."""
    return pd.Series([_measure(text) for text in texts])


# A filter on the measures stays above them; Spark would otherwise measure each text twice, in two Python processes a task.
measures = measures.asNondeterministic()


@dataclass
class QualityModel:
    """The classifier's weights, the corpus average, the path of the table of sites, and the trust in host and corpus."""

    weights: list[float]
    average: float
    sites: str
    host_weight: float
    section_weight: float
    columns: tuple[str, str] = ("source", "lang")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _evidence(weights: list[float], found: Column) -> Column:
    terms = (found[i] * w for i, w in enumerate(weights[1:]))
    return sum(terms, F.lit(weights[0]))


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Weights on the raw measures, intercept first, of a logistic fit with a small penalty."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    w, penalty = np.zeros(z.shape[1]), np.r_[0.0, np.full(x.shape[1], 1.0)]
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty + 1e-6)
        w += np.linalg.solve(curve, z.T @ (y - p) - penalty * w)
    scaled = w[1:] / spread
    return [float(w[0] - scaled @ mean), *scaled.tolist()]


def _site(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _shrunk(total: Column, count: Column, towards: Column, weight: Column) -> Column:
    return (total + weight * towards) / (count + weight)


def _prior_weight(groups: DataFrame, total: str, count: str) -> float:
    """Documents' worth of trust in the level above, from how far groups differ beyond chance."""
    p = F.col(total) / F.col(count)
    row = groups.agg(
        F.sum(total).alias("s"), F.sum(count).alias("n"), F.count("*").alias("k"),
        F.sum(F.pow(count, 2.0)).alias("n2"), F.sum(F.col(count) * p * p).alias("np2"),
    ).first()
    if not row["n"] or row["k"] < 2:
        return 100.0
    mean, n = row["s"] / row["n"], row["n"]
    between = row["np2"] - n * mean * mean - (row["k"] - 1) * mean * (1 - mean)
    variance = max(between / max(n - row["n2"] / n, 1e-9), 1e-6)
    return float(np.clip(mean * (1 - mean) / variance - 1, 1.0, 1e5))


def fit_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: tuple[str, str] = ("source", "lang"),
    label: str = "quality",
) -> tuple[QualityModel, DataFrame]:
    """Fit on labelled rows; average over all documents.  Returns the model and every document's measures.

    ``site`` names the columns of host and section; null counts as a site of its own.  Labels
    that are null or belong to no document are ignored.  Without both good and bad labels
    every document counts as good; an empty table gives no measures.
    """
    folder = work_folder(spark, "quality", unique=True)
    docs.select(
        docs[key].alias("key"), _site(site[0]).alias("host"), _site(site[1]).alias("section"), measures(docs[text]).alias("found")
    ).write.parquet(f"{folder}/measures")
    found = spark.read.parquet(f"{folder}/measures")
    known = labels.select(labels[key].alias("key"), labels[label].cast("double").alias("y")).dropna()
    labelled = found.join(known, "key").select("key", "found", "y")
    share = MAX_TRAINING_ROWS / max(labelled.count(), 1)
    sample = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000)).orderBy("key").collect()
    y = np.array([row["y"] > 0 for row in sample], float)
    if len(y) and 0 < y.mean() < 1:
        weights = _logistic(np.array([row["found"] for row in sample]), y)
    else:
        weights = [10.0] + [0.0] * len(MEASURES)
    good = 1 / (1 + F.exp(-_evidence(weights, F.col("found"))))
    sections = found.groupBy("host", "section").agg(F.sum(good).alias("good"), F.count("*").alias("n"))
    sections.write.parquet(f"{folder}/sections")
    sections = spark.read.parquet(f"{folder}/sections")
    hosts = sections.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    total = hosts.agg(F.sum("host_good").alias("good"), F.sum("host_n").alias("n")).first()
    average = float(np.clip(total["good"] / total["n"], 1e-6, 1 - 1e-6)) if total["n"] else 0.5
    weights_above = _prior_weight(hosts, "host_good", "host_n"), _prior_weight(sections, "good", "n")
    sections.join(hosts, "host").write.parquet(f"{folder}/sites")
    return QualityModel(weights, average, f"{folder}/sites", *weights_above, site), found


def _score(rows: DataFrame, sites: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``site_quality``, ``quality`` and ``keep`` to rows with host, section and found.

    A document's site is judged by its other documents, so that no document counts twice.
    """
    evidence = _evidence(model.weights, F.col("found"))
    own = 1 / (1 + F.exp(-evidence))

    def others(level: str, towards: Column, weight: float) -> Column:
        good, n = F.greatest(F.col(f"{level}good") - own, F.lit(0.0)), F.col(f"{level}n") - 1
        return F.coalesce(_shrunk(good, n, towards, F.lit(weight)), towards)

    site = others("", others("host_", F.lit(model.average), model.host_weight), model.section_weight)
    site = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), site))
    scored = rows.join(sites, ["host", "section"], "left").withColumn("site_quality", site)
    odds = evidence + _log_odds(F.col("site_quality")) - _log_odds(F.lit(model.average))
    scored = scored.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return scored.withColumn("keep", F.col("quality") >= KEEP_FROM)


def score_measures(spark: SparkSession, found: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """One row per document: key, its site's quality, its own, and whether to keep it."""
    scored = _score(found, spark.read.parquet(model.sites), model)
    return scored.select(F.col("key").alias(key), "site_quality", "quality", "keep")


def keep_good(spark: SparkSession, docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents worth keeping, with their own columns only; repeated rows are judged alike.

    ``docs`` are those that the model was fitted on.  Texts are measured once more: a join with
    the stored measures would shuffle every text.
    """
    host, section = model.columns
    columns = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    rows = docs.select(columns, _site(host).alias("host"), _site(section).alias("section"), measures(docs[text]).alias("found"))
    return _score(rows, spark.read.parquet(model.sites), model).where("keep").select("row.*")
