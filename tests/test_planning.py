"""Rooms placed booking by booking, and a forecast held against what came."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.plans.planning import arrivals_forecast
from lodgeflow.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import compare_frames


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_first_come_first_served(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    sizes = {}
    for b in t.branches.collect():
        for r in b["rooms"]:
            sizes.setdefault((b["branch_number"], r["room_number"]), (r["room_size"] or "").strip().lower() or None)
    bookings = {(r["created_time"], r["reservation_number"], m["branch_number"], m["room_number"], r["check_in_date"], r["check_out_date"])
                for r in t.reservations.collect() for m in r["rooms"] if (m["branch_number"], m["room_number"]) in sizes and r["check_in_date"] < r["check_out_date"]}
    taken, want = defaultdict(set), []
    for _, number, branch, room, start, end in sorted(bookings):
        nights = {start + dt.timedelta(days=i) for i in range((end - start).days)}
        others = sorted(r for (b, r), s in sizes.items() if b == branch and s is not None and s == sizes[branch, room])
        given = next((r for r in [room, *others] if not taken[branch, r] & nights), None)
        if given is not None:
            taken[branch, given] |= nights
        want.append((number, branch, room, given, "unplaced" if given is None else "kept" if given == room else "moved"))
    assert sorted(map(tuple, jobs.assign_rooms(spark, t).collect()), key=str) == sorted(want, key=str)


def test_forecast_beats_the_mean_and_ignores_the_future(spark):
    t, as_of = Tables(spark, str(data_root() / "sf0.1")), dt.datetime(2026, 6, 14)
    got = jobs.arrivals_forecast(spark, t).cache()
    week = F.date_add(F.lit(as_of.date()), (F.floor(F.date_diff(F.to_date("start_time"), F.lit(as_of.date())) / 7) * 7).cast("int")).alias("week_start")
    came = t.rentals.groupBy("branch_number", week).agg(F.count("*").alias("came"))
    mean = came.where((F.col("week_start") < as_of.date()) & (F.col("week_start") >= as_of.date() - dt.timedelta(days=364))).groupBy("branch_number").agg((F.sum("came") / 52).alias("mean"))
    both = got.join(came, ["branch_number", "week_start"], "left").join(mean, "branch_number", "left").fillna(0)
    own, plain = both.agg(*[F.sum((F.col(c) - F.col("came")) ** 2) for c in ("expected_arrivals", "mean")]).first()
    print("squared error", own, "of the mean", plain)
    assert own < plain and got.count() == 8 * t.branches.count() and got.agg(F.min("expected_arrivals")).first()[0] >= 0
    known = F.lit(as_of).cast("timestamp_ntz")
    compare_frames(arrivals_forecast(t.branches, t.rentals.where(F.col("start_time") < known), t.reservations.where(F.col("created_time") < known), as_of), got)
