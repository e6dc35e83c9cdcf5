import random
from itertools import permutations

from lodgeflow.llm.filter_audit import FILTERS, count_failures, interaction_report, interactions

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def slow_report(docs, labels):
    """The report by running every order over every document."""
    good, toxic = ({i for i, *own in labels if i is not None and own[at] == 1} for at in (0, 1))
    failed = []
    for i, text, source in docs:
        text = text or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs),
        }
        failed.append((i, source or "", {f for f, v in fails.items() if v}))
    out = {}
    for part in {p for _, p, _ in failed}:
        own = [(i, f) for i, p, f in failed if p == part]
        shapley = dict.fromkeys(FILTERS, 0)
        for order in map("".join, permutations(FILTERS)):
            left = own
            for step, f in enumerate(order, 1):
                removed = [i for i, fails in left if f in fails]
                out[part, order, step] = [
                    len(left) - len(removed), len(removed), sum(f in fails for _, fails in own) - len(removed),
                    sum(fails == {f} for _, fails in own), sum(i in good for i in removed), sum(i in toxic for i in removed),
                ]
                left = [(i, fails) for i, fails in left if f not in fails]
                shapley[f] += len(removed)
        for order in map("".join, permutations(FILTERS)):
            for step, f in enumerate(order, 1):
                out[part, order, step].append(shapley[f])
    return out


def as_dict(frame):
    return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in frame.collect()}


def documents():
    """Made-up texts: long, repetitive, shouting and with symbols, many of them held by several documents."""
    rng = random.Random(5)
    texts = ["", None, "short", "AB cd", "50 % off", " ".join(f"w{i}" for i in range(250)), "so " * 300, "\n".join(f"W{i}\tX" for i in range(150)), " ".join(f"v{i} |" for i in range(400))]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None])) for i in range(120)]
    docs += [(None, "short", "a"), (None, "short", "a"), (3, docs[3][1], "b"), docs[7], docs[7]]
    rng.shuffle(docs)
    return docs, [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 0), (None, 1, 1)]


def test_same_as_running_every_order_however_the_files_arrive(spark, tmp_path):
    docs, labels = documents()
    told = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, n int")
    want = slow_report(docs, labels)
    for name, order in (("falling", False), ("rising", True)):
        path = str(tmp_path / name)
        for at in range(5):  # later files hold smaller ids, or larger ones
            frame.where(f"coalesce(doc_id, 0) div 25 = {at if order else 4 - at}").coalesce(1).write.mode("append").parquet(path)
        assert as_dict(interaction_report(spark, path, told)) == want


def test_a_later_call_reads_only_new_files(spark, tmp_path):
    docs, labels = documents()
    told = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    path, folder = str(tmp_path / "docs"), str(tmp_path / "run")
    spark.createDataFrame(docs[60:], "doc_id long, text string, source string").coalesce(1).write.parquet(path)
    assert as_dict(interactions(count_failures(spark, path, told, folder))) == slow_report(docs[60:], labels)
    spark.createDataFrame(docs[:60], "doc_id long, text string, source string").coalesce(1).write.mode("append").parquet(path)
    assert as_dict(interactions(count_failures(spark, path, told, folder))) == slow_report(docs, labels)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "none"))
    assert interaction_report(spark, str(tmp_path / "none"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
