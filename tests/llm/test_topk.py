import math

import numpy as np

from lodgeflow.llm import topk
from lodgeflow.llm.topk import top_k


def test_same_as_scoring_all_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 200)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + 0.02 * rng.normal(size=8)).round(2).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]  # ties
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 10 == 0).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (1, [0.5, 0.5], 1), (2, None, None), (3, [None, 1.0], 1), (4, [float("nan"), 1.0], 1),
        (5, [float("inf"), 1.0], 1), (None, [1.0, 1.0], 1), (6, [1e30, 1.0], 1), (7, [-1.0], 1), (8, [], 1),
    ]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int"), lambda i: i == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 65536), (0, 2, 8, 0), (0, 3, 7, -65536)]
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), lambda i: i == 0).count() == 0


def test_large_components_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(5)
    sizes = [1.0, 2.0**19, 2.0**30, 2.0**50]
    rows = [(i // 2, (rng.normal(size=3) * sizes[i // 2 % 4]).tolist()) for i in range(120)]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    want = []
    for q, own in (x for x in whole if x[0] % 5 == 0):
        scores = [(-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in whole if i != q]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if abs(x[0]) < 2**63)[:5], 1)]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 5 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_products_beyond_64_bits_have_no_score():
    a, b = np.array([[2**61, 2**61, 5], [3, 0, 1]]), np.array([[2**61, -(2**61), 7], [2**61, 2**61, 0], [1, 1, 1]])
    exact = [[sum(x * y for x, y in zip(p, q, strict=True)) for q in b.tolist()] for p in a.tolist()]
    assert topk._product(a, b).tolist() == [[s if abs(s) < 2**63 else topk.NONE for s in row] for row in exact]
