"""Language identification with unigram piece models.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability is
the sum over all its segmentations into pieces, which a forward pass over its piece occurrences
gives; a text goes to the language that makes its words most likely. The probabilities
are learned by expectation maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.pieces import Edges, PieceIndex, WordTable, in_parts, load_pieces

UNKNOWN = "und"
#: Runs of letters; longer words count as parts of this length, so that no product of probabilities vanishes.
LONGEST = 24
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}")
#: Probability of a character that is no piece, alike in all languages.
LONE = 1e-6


@lru_cache(maxsize=1)
def piece_index(model: str) -> PieceIndex:
    return PieceIndex([p.lower() if p else None for p in load_pieces(model)[0]])


def _forward(edges: Edges, p: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each word up to each place; one column per language."""
    alpha = np.zeros((int(edges.last[-1]) + 1, p.shape[1]))
    alpha[edges.first] = 1
    for step in edges.steps():
        end = edges.end[step]
        if len(end):
            cuts = np.flatnonzero(np.diff(end, prepend=-1))
            alpha[end[cuts]] = np.add.reduceat(alpha[edges.start[step]] * p[edges.piece[step]], cuts)
    return alpha


def _expected(edges: Edges, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in words that occur `counts` times (one column per language)."""
    alpha = _forward(edges, p)
    beta = np.zeros_like(alpha)
    beta[edges.last] = counts / alpha[edges.last]
    used = np.zeros_like(p)
    for step in reversed([*edges.steps()]):
        start, end, piece = edges.start[step], edges.end[step], edges.piece[step]
        flow = p[piece] * beta[end]
        np.add.at(used, piece, alpha[start] * flow)
        np.add.at(beta, start, flow)
    return used


def fit_pieces(words: list[str], counts: np.ndarray, model: str, rounds: int = 4) -> np.ndarray:
    """Piece probabilities by language from distinct words and how often each language uses them."""
    index = piece_index(model)
    edges = index.edges([" " + w for w in words])
    p = np.full((int(index.ids.max()) + 2, counts.shape[1]), 1 / len(index.ids))
    p[-1] = LONE
    for _ in range(rounds):
        used = _expected(edges, p, counts)[:-1] + 0.01
        p[:-1] = used / used.sum(axis=0)
    return p


def learn_languages(docs: DataFrame, model: str, docs_per_language: int = 150, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of `docs` and their piece probabilities.

    Learns from the whole texts of up to `docs_per_language` documents of each label, picked by a hash of
    the text. Rows without a text or a label are left out.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"))
    # First within parts of a language, so that a common one spreads over tasks; the second pick sees a bounded number of rows.
    part, whole = (F.row_number().over(Window.partitionBy("lang", *more).orderBy("hash")) for more in (["part"], []))
    few = labelled.select("lang", "hash", F.pmod("hash", F.lit(61)).alias("part")).distinct().withColumn("place", part).where(F.col("place") <= docs_per_language)
    cut = few.withColumn("place", whole).where(F.col("place") <= docs_per_language).groupBy("lang").agg(F.max("hash").alias("most"))
    cuts = {r["lang"]: r["most"] for r in cut.collect()}  # a row per language
    if not cuts:
        return [], np.zeros((1, 0))
    picked = F.lit(False)
    for name, most in cuts.items():
        picked = picked | ((F.col("lang") == name) & (F.col("hash") <= most))
    sample = labelled.where(picked).dropDuplicates(["lang", "hash"])
    seen = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST}}}"), F.lit(0))).alias("word"))
        .groupBy("word", "lang").count().toPandas()
    )
    table = seen.pivot_table(index="word", columns="lang", values="count", fill_value=0).sort_index()
    if table.empty:
        return [], np.zeros((1, 0))
    return list(table.columns), fit_pieces(list(table.index), table.to_numpy(float), model)


def language_udf(spark, languages: list[str], p: np.ndarray, model: str) -> Callable[[Column], Column]:
    """A function of a text column that gives struct `lang_pred`, `score`."""
    shared = spark.sparkContext.broadcast(p)  # a number per piece of the vocabulary and language
    tables: dict[int, WordTable] = {}

    def logs(words: list[str]) -> list[bytes]:
        edges = piece_index(model).edges([" " + w for w in words])
        rows = np.log(_forward(edges, shared.value)[edges.last]).astype(np.float32).tobytes()
        size = 4 * len(languages)
        return [rows[i : i + size] for i in range(0, len(rows), size)]

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        table = tables.setdefault(0, WordTable(logs))
        out = []
        for part in in_parts(texts):
            words = [WORD.findall(t.lower()) if t and languages else [] for t in part]
            known = table.of([w for own in words for w in own])
            for own in words:
                if not any(c.isalpha() for w in own for c in w):  # a run may also hold only signs such as fractions
                    out.append((UNKNOWN, 0.0))
                    continue
                total = np.frombuffer(b"".join(map(known.__getitem__, own)), np.float32).reshape(-1, len(languages)).sum(axis=0, dtype=float)
                best = int(total.argmax())
                out.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return identify


def identify_languages(docs: DataFrame, learn_from: DataFrame, model: str, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score` (the chosen language's share of the texts' likelihood).

    A null text, one without letters, or any text when there was nothing to learn from is
    `und` with score 0. Columns of these names are replaced; no other column is looked at.
    """
    identify = language_udf(docs.sparkSession, *learn_languages(learn_from, model), model)
    both = docs.withColumn("_language", identify(F.col(text)))
    return both.withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}).drop("_language")


def language_report(docs: DataFrame, model: str) -> DataFrame:
    """Per document its predicted language. A quarter of the documents, picked by their id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
