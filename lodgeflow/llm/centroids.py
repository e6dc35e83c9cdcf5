"""Clusters vectors of 64 whole numbers around centroids, with exact distances from bit planes.

Bit i of all 64 components of a vector is one 64-bit number, its plane i. The inner product of two vectors is
the sum over all pairs of their planes of the bits set in both, weighed by the places of the two bits; the highest
plane holds the sign and counts as negative. With both vectors' squares it gives the distance. Vectors are cut
into planes once and stored so; every round reads only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably

WIDTH = 64
#: Squared distances between vectors whose components stay below this size fit in 64 bits.
LARGEST = 2**27
#: Rows whose distances are worked out together.
PART_ROWS = 8_192


def to_planes(vectors: np.ndarray, n: int) -> np.ndarray:
    """The `n` bit planes of each row of 64 whole numbers, lowest bit first."""
    bits = (vectors[:, None, :] >> np.arange(n)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The rows that `to_planes` was given."""
    bits = np.unpackbits(planes.astype("<u8").view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return sum(np.int64(w) * bits[:, i] for i, w in enumerate(place_values(planes.shape[1])))


def place_values(n: int) -> list[int]:
    return [*(1 << i for i in range(n - 1)), -(1 << n - 1)]


def inner_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of each row of `planes` with one vector's planes."""
    out = np.zeros(len(planes), np.int64)
    for i, w in enumerate(place_values(planes.shape[1])):
        for j, v in enumerate(place_values(len(other))):
            if other[j]:
                out += w * v * np.bitwise_count(planes[:, i] & other[j]).astype(np.int64)
    return out


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid, the smaller where two are as near, and the squared distance."""
    n = int(np.abs(centroids).max(initial=0)).bit_length() + 1
    distances = np.stack([squares - 2 * inner_products(planes, p) + int(c @ c) for p, c in zip(to_planes(centroids, n), centroids, strict=True)])
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(planes))]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of stored vectors with their planes and squares."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            part = batch.slice(at, PART_ROWS)
            yield part, part.column("planes").flatten().to_numpy().view(np.uint64).reshape(part.num_rows, -1), part.column("square").to_numpy()


def _cut(vectors: DataFrame, planes: int) -> DataFrame:
    """Vectors as stored for the rounds: `id`, `planes` and `square`, the inner product with itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(-1, WIDTH)
            own = pa.FixedSizeListArray.from_arrays(pa.array(to_planes(v, planes).view(np.int64).ravel()), planes).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), own, pa.array((v * v).sum(axis=1))], ["id", "planes", "square"])

    return vectors.mapInArrow(cut, f"id {vectors.schema['id'].dataType.simpleString()}, planes array<long>, square long")


def _totals(stored: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Of each cluster that has vectors: their number, their summed squared distance and their summed components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), 2 + WIDTH), np.int64)
        for _, planes, squares in _parts(batches):
            cluster, distance = nearest(planes, squares, centroids)
            own = np.column_stack([np.ones_like(distance), distance, from_planes(planes)])
            for c in np.unique(cluster):
                totals[c] += own[cluster == c].sum(axis=0)
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].tolist(), pa.list_(pa.int64()))], ["cluster", "totals"])

    parts = stored.mapInArrow(add, "cluster long, totals array<long>")
    sums = F.array(*[F.sum(F.col("totals")[i].cast("decimal(38,0)")) for i in range(2 + WIDTH)])
    return {r["cluster"]: (int(r["t"][0]), int(r["t"][1]), [*map(int, r["t"][2:])]) for r in parts.groupBy("cluster").agg(sums.alias("t")).collect()}


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray, dict[int, int]]:
    """Clusters by `rounds` of assigning each vector to its nearest centroid and moving each centroid to the floor of
    its vectors' mean; a centroid without vectors stays. Returns one row per vector (`key`, `cluster`,
    `distance`, squared), the final centroids, and each cluster's summed distance.

    Components x count as floor(scale * x). Vectors of another length than 64, and those that are null or hold null or
    non-finite components, take no part. A vector with a component of 2**27 or more in size after scaling has
    distances beyond 64 bits: it is returned with a null cluster and distance, and moves no centroid.

    The first centroids are the vectors with the smallest SHA-256 of "seed:key", a null key last and equal keys in
    order of their vectors; with fewer than `k` vectors there are fewer clusters. Repeated rows count each.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where((F.size(vector) == WIDTH) & finite).select(F.col(key).alias("id"), F.col(vector).alias("own"), scaled.alias("v"))
    fits = F.forall("own", lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    fitting = kept.where(fits).select("id", "v")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r["v"] for r in fitting.orderBy(rank.asc_nulls_last(), "v").limit(k).collect()], np.int64).reshape(-1, WIDTH)
    most = fitting.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0] or 0
    stored = store_reliably(_cut(fitting, int(most).bit_length() + 1), "planes")
    for _ in range(rounds if len(centroids) else 0):
        for c, (n, _, sums) in _totals(stored, centroids).items():
            centroids[c] = [s // n for s in sums]
    inertia = {c: distance for c, (_, distance, _) in _totals(stored, centroids).items()} if len(centroids) else {}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, planes, squares in _parts(batches):
            cluster, distance = nearest(planes, squares, centroids)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = stored.mapInArrow(assign, f"id {stored.schema['id'].dataType.simpleString()}, cluster int, distance long")
    beyond = kept.where(~fits).select("id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"))
    return assigned.unionByName(beyond).withColumnRenamed("id", key), centroids, inertia


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Per vector: its cluster and squared distance, those distances summed over the cluster and over all, and a digest of its centroid."""
    assigned, centroids, inertia = cluster_vectors(vectors)
    about = [(c, inertia.get(c, 0), sum(inertia.values()), ",".join(map(str, v))) for c, v in enumerate(centroids.tolist())]
    clusters = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, components string")
    named = clusters.withColumn("centroid_sha256", F.sha2("components", 256)).drop("components")
    return assigned.join(F.broadcast(named), "cluster", "left").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
