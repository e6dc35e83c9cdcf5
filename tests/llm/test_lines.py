import hashlib
import random

import numpy as np
import pytest
import xxhash

from lodgeflow.llm import lines
from lodgeflow.llm.lines import CuckooFilter, add_documents, count_lines, delete_documents, drop_frequent_lines, line_dedup_report

SCHEMA = "doc_id long, text string"


def brute(docs, min_docs):
    key = lambda x: x.encode().strip().lower()
    held = {}
    for _, t in docs:
        for k in {key(x) for x in (t or "").split("\n")}:
            held[k] = held.get(k, 0) + 1
    out = {}
    for d, t in docs:
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if not key(x) or held[key(x)] < min_docs]
        out[d] = (len(all_lines), len(all_lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    pool = [f"Line {i} É" if i % 3 else f" \x0bline {i}\t" for i in range(60)] + ["", " ", "\x85", "É"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 12)))) for i in range(90)]
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, "line 1 É\r\n" * 20_000)]


def test_same_as_counting_by_hand(spark, docs):
    got = {r[0]: tuple(r)[1:] for r in line_dedup_report(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == brute(docs, 10)


def test_joined_when_there_are_many_frequent_lines(spark, docs, monkeypatch):
    frame = spark.createDataFrame([(*d, 1) for d in docs], SCHEMA + ", n_lines int")
    monkeypatch.setattr(lines, "SHARD_KEYS", 5)
    by_filter, by_join = (sorted(map(str, drop_frequent_lines(frame, 10, 3, broadcast_keys=n).collect())) for n in (10**6, 3))
    assert by_filter == by_join


def test_deleting_documents_undoes_adding_them(spark, docs):
    a, b = spark.createDataFrame(docs[:40], SCHEMA), spark.createDataFrame(docs[40:], SCHEMA)
    rows = lambda df: sorted((bytes(r["line"]), r["n_docs"]) for r in df.collect())
    both = add_documents(count_lines(a), b)
    assert rows(both) == rows(count_lines(a.unionByName(b)))
    assert rows(delete_documents(both, b)) == rows(count_lines(a))


@pytest.mark.parametrize("broadcast_keys", [10**6, 0])
def test_stored_counts_of_other_documents_decide(spark, broadcast_keys):
    asked = spark.createDataFrame([(1, "Menu\nfirst"), (2, "menu \nsecond\nsecond")], SCHEMA)
    batch = spark.createDataFrame([(i, f"MENU\nnumber {i}") for i in range(10, 18)], SCHEMA)
    texts = lambda known: [r["text"] for r in drop_frequent_lines(asked, broadcast_keys=broadcast_keys, known=known).orderBy("doc_id").collect()]
    before = count_lines(asked)
    after = add_documents(before, batch)
    assert texts(before) == ["Menu\nfirst", "menu \nsecond\nsecond"]
    assert texts(after) == ["first", "second\nsecond"]
    assert texts(delete_documents(after, batch)) == ["Menu\nfirst", "menu \nsecond\nsecond"]


def test_a_line_that_only_the_filter_takes_for_a_counted_one_stays(spark):
    digest = lambda line: xxhash.xxh3_128_digest(line.encode())
    held = CuckooFilter(1)
    held.add(lines._hash([digest("menu")])[0])
    fresh = [f"new {i}" for i in range(1_000_000)]
    alike = fresh[lines._marked([*map(digest, fresh)], [held.table.tobytes()]).argmax()]
    known = count_lines(spark.createDataFrame([(i, "menu") for i in range(10)], SCHEMA))
    asked = spark.createDataFrame([(1, f"menu\n{alike}")], SCHEMA)
    assert held.contains(lines._hash([digest(alike)])).all()
    assert [r["text"] for r in drop_frequent_lines(asked, known=known).collect()] == [alike]


def test_filter_adds_and_removes():
    values = np.random.default_rng(3).integers(0, 2**64, 5000, dtype=np.uint64)
    held = CuckooFilter(4000)
    for v in values[:4000]:
        held.add(v)
    assert held.contains(values[:4000]).all() and held.contains(values[4000:]).mean() < 0.01
    for v in values[:2000]:
        held.remove(v)
    assert held.contains(values[2000:4000]).all() and held.contains(values[:2000]).mean() < 0.01
    assert values[3000] in held


def test_empty_table(spark):
    assert line_dedup_report(spark.createDataFrame([], SCHEMA)).count() == 0
