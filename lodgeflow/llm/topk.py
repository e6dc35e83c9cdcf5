"""Exact top-k search by inner product with block-at-a-time pruning.

Candidates are split into shards, and a shard's rows into blocks of similar vectors. A block keeps
the largest and smallest value of each dimension (its term maxima), so their sum weighted by a
query bounds every score in it. Each query visits blocks from the highest bound
down, scores whole blocks from their rows, and stops once the next bound is below its k-th score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_ROWS = 1_024
BLOCK_ROWS = 128
#: Scaled components from here on do not fit in 64 bits themselves.
LARGEST = 2.0**63
NONE = np.iinfo(np.int64).min


def _most(a: np.ndarray, b: np.ndarray) -> float:
    """No inner product, nor any sum on the way to it, is larger in size."""
    return float(np.abs(a.astype(np.float64)).max()) * float(np.abs(b.astype(np.float64)).max()) * a.shape[1] if a.size and b.size else 0.0


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; those that do not fit in 64 bits are `NONE`."""
    most = _most(a, b)
    if most < 2**53:  # floats hold them exactly
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    out = a @ b.T  # right but for a multiple of 2**64
    if most >= 2**63:
        about = a.astype(np.float64) @ b.T.astype(np.float64)
        out[np.abs(about - out) >= 2**63] = NONE
        # Where the float itself may be that far off, whole numbers of any size decide.
        sizes = [np.abs(x.astype(np.float64)).max(axis=1) for x in (a, b)]
        for i, j in np.argwhere(np.outer(*sizes) * a.shape[1] ** 2 >= 2**112):
            exact = sum(x * y for x, y in zip(a[i].tolist(), b[j].tolist(), strict=True))
            out[i, j] = exact if abs(exact) < 2**63 else NONE
    return out


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each query and block, a number that no score in the block exceeds."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    most = max(_most(up, high), _most(down, low))
    if most < 2**62:
        return _product(up, high) + _product(down, low)
    up, down, high, low = (x.astype(np.float64) for x in (up, down, high, low))
    bounds = up @ high.T + down @ low.T
    # Rounding is off by less than this share of the sizes that were added.
    bounds += (np.abs(up) @ np.abs(high).T + np.abs(down) @ np.abs(low).T) * (queries.shape[1] + 4) * 2.0**-51 + 2048
    beyond = bounds >= 2**63
    return np.where(beyond, np.iinfo(np.int64).max, np.where(beyond, 0, np.maximum(bounds, -(2.0**63))).astype(np.int64))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def search_shard(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best rows, best first; unused places score `NONE`."""
    order = np.argsort((rows.astype(np.float64) @ rows[:64].T.astype(np.float64)).argmax(axis=1), kind="stable")  # similar rows side by side
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = _bounds(queries, high, low)
    visits = np.argsort(~bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), NONE)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = visits[active, turn]
        going = bounds[active, block] >= scores[active, -1]  # an equal score may still win by its id
        active, block = active[going], block[going]
        for b in np.unique(block):
            q, part = active[block == b], slice(starts[b], starts[b] + BLOCK_ROWS)
            new = _product(queries[q], rows[part])
            new[query_ids[q][:, None] == ids[part]] = NONE
            found, names = np.hstack([scores[q], new]), np.hstack([best[q], np.broadcast_to(ids[part], new.shape)])
            first = np.lexsort((names, ~found))[:, :k]
            scores[q], best[q] = np.take_along_axis(found, first, 1), np.take_along_axis(names, first, 1)
    return scores, best


def top_k(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the k rows with the highest inner product
    for each query row, ties to the smaller id; a query never finds its own id.

    Components x count as floor(scale * x). Rows with a null id or vector, or with null or non-finite
    components, take no part, nor do components and scores that do not fit in 64 bits. Rows that repeat an id with
    another vector are found, and ask, each on their own; equal rows count once. Shorter vectors are padded with zeros.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    kept = vectors.where(F.col(key).isNotNull() & usable).select(F.col(key).alias("id"), scaled.alias("v")).distinct().withColumn("version", F.xxhash64("v"))
    n = kept.agg(F.count("*"), F.count_if(is_query(F.col("id")))).first()
    shards, chunks = -(-n[0] // SHARD_ROWS) or 1, -(-n[1] // QUERY_ROWS) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id", "version"), F.lit(count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    rows = dealt(kept, "shard", shards, "chunk", chunks).groupBy("shard", "chunk")
    queries = dealt(kept.where(is_query(F.col("id"))), "chunk", chunks, "shard", shards).groupBy("shard", "chunk")

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "version": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(own["v"].map(len).max(), asked["v"].map(len).max(), 1)
        ids = asked["id"].to_numpy()
        scores, best = search_shard(own["id"].to_numpy(), _matrix(own["v"], width), ids, _matrix(asked["v"], width), k)
        real = scores > NONE
        n_found = real.sum(axis=1)
        return pd.DataFrame({"query_id": np.repeat(ids, n_found), "version": np.repeat(asked["version"].to_numpy(), n_found), "vec_id": best[real], "score": scores[real]})

    found = rows.cogroup(queries).applyInPandas(search, "query_id long, version long, vec_id long, score long")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
