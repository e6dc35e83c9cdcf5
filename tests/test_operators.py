"""Shared routines checked against brute force on small hand-made rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lodgeflow.operators.intake import number_lines, with_verdict
from lodgeflow.operators.intervals import covering, earliest_covering_bill
from lodgeflow.operators.numbering import next_ids, position_by
from lodgeflow.operators.patching import apply_patches


def test_positions_are_dense_and_ordered_across_partitions(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(-10_000, 10 ** 15), 3000) + [10 ** 15 + 5, 10 ** 15 + 6]
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(13)
    got = {r["k"]: r["position"] for r in position_by(df, "k").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_positions_by_composite_key(spark):
    rows = [(1, 5), (1, 2), (0, 9), (2, 0), (1, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = sorted((r["a"], r["b"], r["position"]) for r in position_by(df, ["a", "b"]).collect())
    assert got == [(0, 9, 1), (1, 2, 2), (1, 3, 3), (1, 5, 4), (2, 0, 5)]


def test_next_ids_start_after_base_and_at_one_when_empty(spark):
    req = spark.createDataFrame([(30,), (10,), (20,)], "request_id long")
    got = sorted(tuple(r) for r in next_ids(req, "request_id", F.lit(100), "id").collect())
    assert got == [(10, 101), (20, 102), (30, 103)]
    empty_max = spark.createDataFrame([], "x long").agg(F.max("x")).scalar()
    got = sorted(tuple(r) for r in next_ids(req, "request_id", empty_max, "id").collect())
    assert got == [(10, 1), (20, 2), (30, 3)]


def test_patches_replace_listed_columns_including_null(spark):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k long, s string, n int")
    patches = spark.createDataFrame([(1, None), (3, "z"), (9, "nobody")], "k long, s string")
    got = sorted(tuple(r) for r in apply_patches(base, patches, ["k"], ["s"]).collect())
    assert got == [(1, None, 10), (2, "b", 20), (3, "z", 30)]


def test_patches_respect_eligibility(spark):
    base = spark.createDataFrame([(1, 5), (2, 6)], "k long, n int")
    patches = spark.createDataFrame([(1, 50), (2, 60)], "k long, n int")
    eligible = spark.createDataFrame([(2,)], "k long")
    got = sorted(tuple(r) for r in apply_patches(base, patches, ["k"], ["n"], eligible).collect())
    assert got == [(1, 5), (2, 60)]


def _t(d, h=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=d, hours=h)


def test_covering_matches_brute_force(spark):
    rnd = random.Random(3)
    intervals = []
    for i in range(200):
        s = rnd.randint(0, 400)
        e = None if i % 17 == 0 else s + rnd.randint(-2, 120)
        intervals.append((rnd.randint(1, 4), i, _t(s), _t(e) if e is not None else None))
    points = [(j, rnd.randint(1, 4), _t(rnd.randint(0, 500), rnd.randint(0, 23))) for j in range(300)]
    iv = spark.createDataFrame(intervals, "key long, iv long, s timestamp_ntz, e timestamp_ntz")
    pt = spark.createDataFrame(points, "pid long, key long, at timestamp_ntz")
    got = sorted((r["pid"], r["iv"]) for r in covering(pt, iv, ["key"], F.col("at"), F.col("s"), F.col("e"))
                 .select("pid", "iv").collect())
    want = sorted((p, i) for p, pk, at in points for k, i, s, e in intervals
                  if k == pk and e is not None and s <= at <= e)
    assert got == want


def test_earliest_covering_bill_prefers_earlier_period_on_shared_edge(spark):
    periods = spark.createDataFrame(
        [(1, _t(0), _t(30), 11), (1, _t(30), _t(60), 12), (1, _t(30), _t(60), 10)],
        "rental_number long, start_time timestamp_ntz, end_time timestamp_ntz, billing_number long")
    probes = spark.createDataFrame([(1, 1, _t(30)), (2, 1, _t(45)), (3, 1, _t(90))],
                                   "pid long, rental_number long, at timestamp_ntz")
    got = sorted(tuple(r) for r in earliest_covering_bill(probes, "pid", periods, ["rental_number"],
                                                          F.col("at")).select("pid", "billing_number").collect())
    assert got == [(1, 11), (2, 10)]


def test_line_numbers_follow_each_bills_highest_line(spark):
    line = "struct<line_number:int>"
    bills = spark.createDataFrame([(1, [{"line_number": 1}]), (2, []), (3, [{"line_number": 4}, {"line_number": 2}])],
                                  f"billing_number long, lines array<{line}>")
    req = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 3), (14, None), (15, 7)],
                                "request_id long, billing_number long")
    got = sorted((r["request_id"], r["line_number"]) for r in number_lines(req, bills, ["request_id"]).collect())
    assert got == [(10, 2), (11, 3), (12, 1), (13, 5), (14, None), (15, 1)]


def test_verdict_takes_first_failing_reason(spark):
    df = spark.createDataFrame([(1, None, 5), (2, 1, None), (3, 1, 5)], "id long, a long, b long")
    got = sorted(tuple(r) for r in with_verdict(df, (F.col("a").isNull(), "no a"), (F.col("b").isNull(), "no b"))
                 .select("id", "reason", "accepted").collect())
    assert got == [(1, "no a", False), (2, "no b", False), (3, None, True)]


def test_previous_in_order_matches_a_window_even_for_a_hot_group(spark):
    from pyspark.sql import Window

    from lodgeflow.operators.ordering import previous_in_order
    rnd = random.Random(5)
    rows = [(1, t, rnd.randint(0, 99)) for t in rnd.sample(range(100000), 3000)]  # one hot group
    rows += [(g, t, rnd.randint(0, 99)) for g in range(2, 40) for t in rnd.sample(range(1000), 5)]
    df = spark.createDataFrame(rows, "g long, t long, v long").repartition(11)
    got = {(r.g, r.t): r.prev_v for r in previous_in_order(df, ["g"], "t", ["v"]).collect()}
    want = {(r.g, r.t): r.p for r in df.select(
        "g", "t", F.lag("v").over(Window.partitionBy("g").orderBy("t")).alias("p")).collect()}
    assert got == want
