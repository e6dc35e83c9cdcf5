import hashlib
import random

import numpy as np
import pytest

from lodgeflow.llm.repeats import GROUP_ROWS, deep_shallow_order, drop_repeats, repeats_report


def brute(docs, length=100):
    seen, out = set(), {}
    for d, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            if s in seen:
                gone[i : i + length] = True
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[d] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize(("seed", "group_rows"), [(1, GROUP_ROWS), (2, GROUP_ROWS), (2, 3)])
def test_same_as_comparing_all_strings(spark, seed, group_rows):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randint(3, 60)))
    pool = [word() for _ in range(25)] + ["x" * 130, "ab" * 90, "\0" * 120]
    docs = [(i, "".join(rng.choice(pool) if rng.random() < 0.8 else word() for _ in range(rng.randint(1, 25)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, docs[3][1]), (503, docs[3][1]), (-4, docs[5][1][20:]), (504, "z" * 100), (505, "z" * 99), (506, "z" * 101), (507, "yz" * 30_000)]
    found = drop_repeats(spark.createDataFrame(docs, "doc_id long, text string"), group_rows=group_rows).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in found} == brute(docs)


def test_repeated_and_missing_ids(spark):
    text = "0123456789" * 3 + "abcdefghij" * 9
    rows = [(None, text, 1), (7, text, 1), (7, text, 1), (7, None, 1)]
    got = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_bytes int")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in got) == [(0, 120, 120), (7, 0, 0), (7, 120, 0), (7, 120, 120)]
    assert repeats_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_deep_shallow_order():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 3, (600, 70)).astype(np.uint8)
    rows[:, :50] = rows[rng.integers(0, 5, 600), :50]
    rows[100:200] = rows[:100]
    groups = rng.integers(0, 4, 600)
    order = deep_shallow_order(groups, rows)
    keys = [(groups[i], rows[i].tobytes()) for i in range(600)]
    assert [keys[i] for i in order] == sorted(keys)
