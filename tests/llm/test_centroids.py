import hashlib
import math

import numpy as np

from lodgeflow.llm.centroids import cluster_report, cluster_vectors, from_planes, inner_products, to_planes

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance int"


def slow_clusters(rows, k=8, rounds=10, scale=1024, seed=3):
    """The same clusters with whole numbers of any size."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, m) in zip(kept, own, strict=True) if m == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return centroids, [(i, n, d) for (i, _), (d, n) in zip(kept, assign(), strict=True)]


def test_same_as_whole_number_arithmetic(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + 0.3 * rng.normal(size=64)).tolist()) for i in range(300)]
    rows += [(i // 2, [float(x) for x in rng.integers(-2000, 2000, 64)]) for i in range(20)] + [rows[5]] * 3 + [(None, [0.0] * 64)]
    centroids, want = slow_clusters(rows)
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    assigned, got, _ = cluster_vectors(frame)
    assert got.tolist() == centroids
    assert sorted(map(str, map(tuple, assigned.collect()))) == sorted(map(str, want))
    for r in cluster_report(frame).collect():
        assert r["cluster_inertia"] == sum(d for _, n, d in want if n == r["cluster"]) and r["inertia"] == sum(d for _, _, d in want)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_odd_rows(spark):
    ones, nothing = [1.0] * 64, float("nan")
    rows = [(1, ones), (1, ones), (2, None), (3, [1.0]), (4, ones[1:] + [None]), (5, ones[1:] + [nothing]), (6, ones[1:] + [float("inf")]), (7, [-1e30] + ones[1:]), (8, [])]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(frame)[0].collect()), key=str) == [(1, 0, 0), (1, 0, 0), (7, None, None)]
    assert cluster_report(frame).count() == 3
    assert cluster_report(frame.limit(0)).count() == 0 == cluster_report(frame.where("vec_id = 3")).count()


def test_planes_give_exact_products():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-(2**27) + 1, 2**27, (50, 64)), rng.integers(-5, 5, (1, 64))
    assert (from_planes(to_planes(a, 28)) == a).all()
    assert (inner_products(to_planes(a, 28), to_planes(b, 4)[0]) == a @ b[0]).all()
    assert (inner_products(to_planes(a, 28), to_planes(a, 28)[0]) == a @ a[0]).all()
