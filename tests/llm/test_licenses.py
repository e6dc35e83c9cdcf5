import random
import re

from lodgeflow.llm import licenses
from lodgeflow.llm.columns import WORD
from lodgeflow.llm.licenses import Template, license_report, scan_licenses


def test_every_matching_block_is_found(spark):
    rng = random.Random(3)
    templates = (Template("x", "a b c d e f", 0.6), Template("y", "c g h a", 0.75), Template("z", "b a", 1.0, in_order=True))
    docs = [(i, " ".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(0, 70)))) for i in range(80)]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()}
    half = 6
    for d, text in docs:
        w = text.split()
        want = set()
        for b in range(0, len(w), half):
            block = set(w[b : b + 2 * half])
            for t in templates[:2]:
                share = len(block & set(t.words)) / len(set(t.words))
                if share >= t.containment:
                    want.add((t.label, b, round(share, 6)))
        found = [m for m in got[d]["matches"] if not m["in_order"]]
        assert {(m["label"], m["block"], round(m["containment"], 6)) for m in found if m["block"] < len(w)} == want
        assert len(found) == len(want)
        places = sorted(p for m in got[d]["matches"] for p in m["places"])
        assert places == [i for i in range(len(w) - 1) if w[i : i + 2] == ["b", "a"]]


def test_phrases_and_notices(spark):
    mit = licenses.NOTICES[4].text
    rows = [
        (1, "CC-BY cc\nby. All rights reserved, Ärights; general public licensee", "x"),
        (2, f"word {mit.upper()} word", None),
        (3, None, "x"), (4, "", "x"), (None, "cc by", "x"), (5, "cc by", "x"), (5, "cc by", "x"),
        (6, "cc bÿ all rights  reserved " + "w " * 50_000 + "GENERAL PUBLIC LICENSE", "x"),
    ]
    got = license_report(spark.createDataFrame(rows, "doc_id long, text string, words string"))
    by = {}
    for r in got.collect():
        by.setdefault(r["doc_id"], []).append(tuple(r)[1:])
    assert by[1] == [(11, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0)]
    assert by[2] == [(len(re.findall(WORD, mit.lower())) + 2, 0, None, None, "", "mit", 1.0)]
    assert by[3] == by[4] == [(0, 0, None, None, "", "", 0.0)]
    assert by[5] == by[None] * 2
    assert by[6] == [(50_008, 2, 2, 50_005, "gpl,reserved", "gpl,reserved", 1.0)]
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
