import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from lodgeflow.llm.languages import _forward, identify_languages, language_report, piece_index


def test_forward_pass_sums_all_segmentations(tokenizer_dir):
    index = piece_index(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    p = np.random.default_rng(1).random((int(index.ids.max()) + 2, 2))
    word, by_text = " thing漢", {}
    edges = index.edges([word, " a"])
    for s, e, i in zip(edges.start, edges.end, edges.piece, strict=True):
        by_text.setdefault((s, e), np.zeros(2)).__iadd__(p[i])
    total = np.zeros(2)
    for n in range(len(word)):
        for cuts in itertools.combinations(range(1, len(word)), n):
            places = [0, *cuts, len(word)]
            total += np.prod([by_text.get(x, np.zeros(2)) for x in zip(places, places[1:])], axis=0)
    assert np.allclose(_forward(edges, p)[edges.last[0]], total)


def test_held_out_documents(spark, mid_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = language_report(docs, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right / n > 0.97


def test_odd_rows(spark, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    known = [(1, "the house and the garden were old", "en"), (2, "das haus und der garten waren alt", "de"), (3, None, "fr"), (4, "texte", None)]
    asked = [(1, "THE garden " * 20_000, "x"), (1, "der Garten", "x"), (None, "der Garten", None), (2, None, "x"), (2, "", "x"), (3, "12 + 3 ...", "x"), (4, "漢字", "x"), (5, "½ ²", "x")]
    frame = spark.createDataFrame(asked, "doc_id long, text string, score string")
    got = identify_languages(frame, spark.createDataFrame(known, "doc_id long, text string, lang string"), model).collect()
    assert [r["lang_pred"] for r in got][:6] == ["en", "de", "de", "und", "und", "und"] and got[6]["lang_pred"] in ("en", "de") and got[7]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = identify_languages(frame, spark.createDataFrame([], "text string, lang string"), model).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_learns_from_runs_longer_than_a_word(spark, tokenizer_dir):
    thai, english = "วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวนสาธารณะ", "the house and the garden were old"
    chinese = "今天天气很好我们一起去公园散步然后回家吃饭看书休息明天还要上班"
    known = spark.createDataFrame([(chinese, "zh"), (english, "en"), (thai, "th")], "text string, lang string")
    asked = spark.createDataFrame([(chinese[3:],), (english,)], "text string")
    got = identify_languages(asked, known, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()
    assert [r["lang_pred"] for r in got] == ["zh", "en"]
