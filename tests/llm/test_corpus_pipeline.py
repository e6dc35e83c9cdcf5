import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def prose(rng, n_lines):
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(n_lines)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], SCHEMA)


def after_two_stages(spark, docs):
    kept = corpus_pipeline.drop_common_lines(spark, docs, "")
    return sorted(r["text"] for r in corpus_pipeline.keep_one_of_each_group(spark, kept, "").collect())


def test_one_of_many_copies_stays_whole(spark):
    rng = random.Random(3)
    copied = "\n".join(prose(rng, 6))
    others = ["\n".join(prose(rng, 3)) for _ in range(12)]
    docs = frame(spark, [copied] * 20 + [f"Site menu\n{t}" for t in others])
    assert after_two_stages(spark, docs) == sorted([copied, *others])


def test_one_of_many_near_copies_stays_whole(spark):
    rng = random.Random(4)
    body = prose(rng, 60)
    near = ["\n".join([*body, f"visit{i}"]) for i in range(20)]
    found = after_two_stages(spark, frame(spark, near))
    assert len(found) == 1 and found[0] in near


def test_texts_of_only_common_lines_stay(spark):
    rng = random.Random(5)
    common = prose(rng, 12)
    texts = ["\n".join(rng.sample(common, 11)) for _ in range(3)] + ["\n".join([*common, *prose(rng, 9)]) for _ in range(12)]
    kept = corpus_pipeline.drop_common_lines(spark, frame(spark, texts), "").collect()
    assert {r["text"] for r in kept if r["doc_id"] < 3} == set(texts[:3])
    assert all(r["n_chars"] == len(r["text"]) for r in kept) and len(kept) == len(texts)


def reread(spark, monkeypatch, name):
    """Has files dealt to tasks in another way once the stage's function `name` is done, as after a change of executors."""
    found = getattr(corpus_pipeline, name)

    def then_changed(*args, **named):
        out = found(*args, **named)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
        return out

    monkeypatch.setattr(corpus_pipeline, name, then_changed)


def test_copies_go_and_others_stay_when_files_are_dealt_anew(spark, monkeypatch, tmp_path):
    rng = random.Random(6)
    texts = ["\n".join(prose(rng, 3)) for _ in range(100)]
    frame(spark, texts + texts[::2]).repartition(40).write.parquet(f"{tmp_path}/docs")
    reread(spark, monkeypatch, "near_duplicates")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        found = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r["text"] for r in found) == sorted(texts)


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "the"), (2, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, ["the house by the sea", f"see the {passage} again", "nothing here"])
    found = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in found) == [0, 2]
