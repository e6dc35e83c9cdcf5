import random

import xxhash

from lodgeflow.llm import simhash
from lodgeflow.llm.simhash import near_duplicate_report, near_duplicates, near_links


def slow_print(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest key reachable over links of three bits or fewer, by comparing all pairs."""
    out = {}
    for k in sorted(prints):
        if k not in out:
            queue = [k]
            while queue:
                x = queue.pop()
                if x not in out:
                    out[x] = k
                    queue += [y for y in prints if y not in out and (prints[x] ^ prints[y]).bit_count() <= 3]
    return out


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(4))
    base = [[word() for _ in range(200)] for _ in range(12)]
    docs = []
    for i in range(150):
        w = list(base[i % 12])
        for _ in range(rng.randint(0, 3)):
            w[rng.randrange(200)] = word()
        docs.append((i, " ".join(w).title() if i % 5 else "\t".join(w)))
    docs += [(200, None), (201, ""), (202, " \n "), (203, "one"), (204, "One two"), (205, "x " * 60_000)]
    got = {r["doc_id"]: r for r in near_duplicate_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    prints = {d: slow_print(t) for d, t in docs}
    assert {d: r["fingerprint"] for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: r["component_id"] for d, r in got.items()} == groups(prints)


def test_links_of_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 7)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)} | {sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(150)}
    for p in list(prints)[:40]:
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), 3)))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = near_links(spark.createDataFrame([(p,) for p in signed.values()], "print long")).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    joined = {p: {p} for p in signed.values()}
    for a, b in links:
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for x in joined[b]:
                joined[x] = joined[a]
    want = groups({p: p for p in prints})
    assert len({id(s) for s in joined.values()}) == len(set(want.values()))


def test_odd_rows(spark):
    rows = [(None, "a b c", 1, 1), (None, "lonely words here now", 1, 1), (4, "a b c", 1, 1), (4, "a b c", 1, 1), (9, "A B c", None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int, key int")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4), (9, 4)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
