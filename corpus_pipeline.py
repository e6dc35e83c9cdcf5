"""Cleans a document table for language-model training, in five stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.contamination import find_contamination
from lodgeflow.llm.languages import UNKNOWN, identify_languages
from lodgeflow.llm.lines import count_lines, drop_frequent_lines
from lodgeflow.llm.queries import piece_model
from lodgeflow.llm.simhash import near_duplicates
from lodgeflow.llm.tokens import encode_documents
from lodgeflow.session import run_folder, store_reliably


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: those without a text or a letter."""
    return identify_languages(docs, docs, piece_model()).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that ten documents or more hold out of all texts.

    Near copies count as one document, or a text with many copies would lose its own lines in all of
    them. A text of nothing but common lines stays whole.
    """
    known = count_lines(keep_one_of_each_group(spark, docs, tables_dir))
    kept = drop_frequent_lines(docs.withColumn("_whole", F.col("text")), known=known)
    text = F.when(F.col("text").rlike(r"^\s*$"), F.col("_whole")).otherwise(F.col("text"))
    return kept.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a `_row` number each, stored: numbers given anew in a later read could differ."""
    return store_reliably(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    numbered = _numbered(docs)
    copies = near_duplicates(numbered, key="_row").where("_row != component_id").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat ten words or more of a benchmark item."""
    numbered = _numbered(docs)
    found = find_contamination(numbered, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), key="_row")
    long = F.exists("spans", lambda s: s["end"] - s["start"] >= 10)  # an item of fewer words is one shorter span
    return numbered.join(found.where(long).select("_row"), "_row", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of each text and checks that they decode to it."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("language identification", keep_identified),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
