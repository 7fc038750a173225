"""The operators over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``embeddings.parquet`` (vec_id, embedding) and
``pages.parquet`` (page_id, url, html).
Tokenizer files lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm import (
    byte_bpe,
    licenses,
    main_text,
    near_copies,
    packing,
    personal_data,
    quality,
    secrets,
    sharding,
    token_alignment,
    vector_links,
    vector_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return byte_bpe.token_digests(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of 4,096 tokens."""
    documents = _table(spark, data_dir, "documents")
    return packing.pack_documents(documents, _tokenizer("word_bpe_49k.json")).drop("ids")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest and all spans."""
    documents = _table(spark, data_dir, "documents")
    model = personal_data.fit_span_model(documents)
    return personal_data.span_digest(personal_data.find_spans(documents, model))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document from its text and its site, and whether to keep it."""
    labels = _table(spark, data_dir, "labels")
    model, measured = quality.fit_quality(spark, _table(spark, data_dir, "documents"), labels)
    return quality.score_measures(spark, measured, model)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(spark, _table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly parallel embeddings."""
    return vector_links.vector_groups(spark, _table(spark, data_dir, "embeddings"))


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = _table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(spark, embeddings, embeddings["vec_id"] % 50 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by a forest that learns from the documents' own unmistakable findings."""
    return secrets.scan_secrets(spark, _table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_notices(_table(spark, data_dir, "documents"))


def _in_small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python a thousand at a time: whole documents can be long, and executors small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


# Stages of a corpus pipeline: each takes and returns documents (doc_id, text, lang, source, n_chars), but for the last.
# A null or empty text passes every stage that has nothing to object to; an empty table stays empty.


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; repeated rows share one fate."""
    _in_small_batches(spark)
    model, _ = quality.fit_quality(spark, docs, _table(spark, data_dir, "labels"))
    return quality.keep_good(spark, docs, model)


def near_copies_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of repeated rows; texts without words all stay."""
    _in_small_batches(spark)
    return near_copies.keep_one_of_each(spark, docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; every row stays, and a null text stays null."""
    _in_small_batches(spark)
    redacted = personal_data.redact(docs, personal_data.fit_span_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as sequences of tokens, one row per piece with its ids; a null or empty text is its end token."""
    _in_small_batches(spark)
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens of two public vocabularies align, against the whole corpus."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.alignment_strength(spark, _table(spark, data_dir, "documents"), *files)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
