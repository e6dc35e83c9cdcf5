"""Runnable corpus jobs: each takes the session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm import centroids, contamination, filter_audit, languages, licenses, lines, packing, personal_data, repeats, simhash, tokens, topk


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat passages of benchmark items."""
    return contamination.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicate_report(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth embedding."""
    return topk.top_k(_table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once lines held by many documents are dropped."""
    return lines.line_dedup_report(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, cards and phone numbers in every document."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return tokens.encode_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"), piece_model(), keep_text=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.language_report(_table(spark, tables_dir, "documents"), piece_model())


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once long strings that stand earlier in the corpus are removed."""
    return repeats.repeats_report(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes at each place of every order of the five, per source."""
    return filter_audit.interaction_report(spark, f"{tables_dir}/documents.parquet", _table(spark, tables_dir, "labels"))


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids of every embedding."""
    return centroids.cluster_report(_table(spark, tables_dir, "embeddings"))
