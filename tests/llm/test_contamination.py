import random
import re

from lodgeflow.llm.columns import WORD
from lodgeflow.llm.contamination import contamination_report, find_contamination

WORDS = "the and of in to Énd a b c".split()


def lower(text):
    return (text or "").encode().lower().decode()


def brute(docs, items, window=10):
    """Every window compared with every position."""
    out = {}
    cut = {i: re.findall(WORD, lower(t)) for i, t in items}
    for d, text in docs:
        w, hit, by = re.findall(WORD, lower(text)), set(), set()
        for i, x in cut.items():
            n = min(window, len(x))
            for s in range(len(x) - n + 1) if x else []:
                for p in range(len(w) - n + 1):
                    if w[p : p + n] == x[s : s + n]:
                        hit.update(range(p, p + n))
                        by.add(i)
        out[d] = (len(w), len(hit), len(by), bool(hit))
    return out


def test_same_as_comparing_all_windows(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    items = [(1, text(25)), (2, text(10)), (3, "only three words"), (4, None), (5, ""), (6, "the " * 14), (7, "Énd of"), (8, text(40))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, f"{text(7)} {items[i % 3][1]}. {text(9)}") for i in range(9)]
    docs += [(200, None), (201, ""), (202, "THE-the " * 30), (203, items[7][1][3:]), (204, " ... ")]
    got = contamination_report(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in got} == brute(docs, items)


def test_odd_tables(spark):
    schema = "doc_id long, text string, words int, start int, item string"
    one = "one two three four five six seven eight nine ten eleven"
    rows = [(None, one, 1, 1, "x"), (1, one, 1, 1, "x"), (1, one, 1, 1, "x"), (1, None, None, None, None)]
    items = spark.createDataFrame([(None, one), (3, one)], "item_id long, text string")
    got = find_contamination(spark.createDataFrame(rows, schema), items).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], len(r["spans"]), r["items"]) for r in got) == [(0, 11, 2, [3]), (1, 0, 0, []), (1, 11, 2, [3]), (1, 11, 2, [3])]
    assert contamination_report(spark.createDataFrame([], schema), items).count() == 0
    clean = contamination_report(spark.createDataFrame(rows, schema), items.limit(0)).collect()
    assert len(clean) == 4 and not any(r["contaminated"] for r in clean)
