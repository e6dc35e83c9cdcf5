"""Planning ahead: a room for every booking, and the arrivals to expect."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right, insort
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import norm_text
from lodgeflow.sources import model

if TYPE_CHECKING:
    import pandas as pd

OUTCOME = "reservation_number long, branch_number long, room_number int, assigned_room int, outcome string"
HORIZON, PAST = 8, 52


def place_bookings(bookings: pd.DataFrame) -> pd.DataFrame:
    """Places the bookings of like rooms one by one, each in the room it asks for if that is free, else the lowest-numbered free one."""
    import pandas as pd

    held: dict[int, list[tuple]] = {}

    def free(room: int, start: dt.date, end: dt.date) -> bool:
        stays = held.setdefault(room, [])
        at = bisect_right(stays, (start, end))
        return (at == 0 or stays[at - 1][1] <= start) and (at == len(stays) or stays[at][0] >= end)

    out = []
    for b in bookings.sort_values(["created_time", "reservation_number", "room_number"]).itertuples():
        start, end = b.check_in_date, b.check_out_date
        given = next((r for r in (b.room_number, *b.alike) if free(r, start, end)), None)
        if given is not None:
            insort(held[given], (start, end))
        out.append((b.reservation_number, b.branch_number, b.room_number, given, "unplaced" if given is None else "kept" if given == b.room_number else "moved"))
    placed = pd.DataFrame(out, columns=["reservation_number", "branch_number", "room_number", "assigned_room", "outcome"])
    return placed.astype({"assigned_room": "Int32"})


def assign_rooms(reservations: DataFrame, branches: DataFrame) -> DataFrame:
    """A room for every booking, first come, first served: the one asked for (``kept``), the lowest-numbered free
    one of the same branch and size (``moved``), or none (``unplaced``).

    A booking is a reservation's room for its nights; those without a night or with an unknown room are left out. Each depends
    on those placed before, so bookings are placed in order within a task. Only like rooms of one branch depend on each other,
    and of these only stretches of time without a night that nobody booked, which bounds a task's share.
    """
    size = F.coalesce(norm_text("room_size"), F.concat(F.lit("only "), F.col("room_number").cast("string")))
    listed = branches.select("branch_number", F.posexplode("rooms").alias("at", "r")).select("branch_number", "at", "r.room_number", "r.room_size")
    rooms = listed.groupBy("branch_number", "room_number").agg(F.min_by(F.struct(F.col("room_size")), "at").alias("first")).select("branch_number", "room_number", "first.*")
    rooms = rooms.withColumn("size", size).drop("room_size")
    alike = rooms.groupBy("branch_number", "size").agg(F.array_sort(F.collect_list("room_number")).alias("alike"))
    asked = (reservations.where("check_in_date < check_out_date")
             .select("reservation_number", "created_time", "check_in_date", "check_out_date", F.explode(F.array_distinct("rooms")).alias("r"))
             .select("reservation_number", "created_time", "check_in_date", "check_out_date", "r.*").distinct())
    group = Window.partitionBy("branch_number", "size").orderBy("check_in_date", "check_out_date", "reservation_number", "room_number")
    before = F.max("check_out_date").over(group.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (asked.join(rooms, ["branch_number", "room_number"])
                 .withColumn("_opens", F.coalesce(F.col("check_in_date") >= before, F.lit(True)).cast("int"))
                 .withColumn("stretch", F.sum("_opens").over(group)).drop("_opens"))
    return stretches.join(alike, ["branch_number", "size"]).groupBy("branch_number", "size", "stretch").applyInPandas(place_bookings, OUTCOME)


def arrivals_forecast(branches: DataFrame, rentals: DataFrame, reservations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Expected arrivals of each branch in the eight weeks from ``as_of`` on, a midnight.

    A week's arrivals are forecast from the reservations already made for it and the branch's mean week over the
    year before. How much each counts is learned, for each number of weeks ahead, by least squares over all branches
    and the past year's weeks, as they could have been forecast then. Later rows are never used.
    """
    origin = F.lit(as_of.date())

    def week(day: Column) -> Column:
        return F.floor(F.date_diff(day, origin) / 7).cast("int")

    known = F.lit(as_of).cast("timestamp_ntz")
    came = rentals.where(F.col("start_time") < known).groupBy("branch_number", week(F.to_date("start_time")).alias("week")).agg(F.count("*").alias("came"))
    weeks = branches.select("branch_number").distinct().withColumn("week", F.explode(F.sequence(F.lit(-2 * PAST - HORIZON), F.lit(HORIZON - 1))))
    year = Window.partitionBy("branch_number").orderBy("week").rowsBetween(-PAST, -1)
    past = weeks.join(came, ["branch_number", "week"], "left").withColumn("came", F.coalesce("came", F.lit(0))).withColumn("mean", F.avg("came").over(year))

    # A reservation is known for its week as many weeks ahead as lie between it and that week's start.
    due = week(F.col("check_in_date"))
    ahead = F.floor((due * 7 - F.date_diff(F.to_date("created_time"), origin) - 1) / 7).cast("int")
    booked = (reservations.where((F.col("created_time") < known) & (due < HORIZON)).select("branch_number", due.alias("week"), F.least(ahead, F.lit(HORIZON - 1)).alias("most"))
              .where("most >= 0").select("branch_number", "week", F.explode(F.sequence(F.lit(0), "most")).alias("ahead")))
    booked = booked.groupBy("branch_number", "week", "ahead").agg(F.count("*").alias("booked"))
    made = past.select("branch_number", (F.col("week")).alias("made"), "mean")
    seen = (past.where(F.col("week") >= -PAST).select("branch_number", "week", "came", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("ahead"))
            .where("week < 0 or week = ahead").withColumn("made", F.col("week") - F.col("ahead"))
            .join(made, ["branch_number", "made"]).join(booked, ["branch_number", "week", "ahead"], "left").withColumn("booked", F.coalesce("booked", F.lit(0)).cast("double")))

    def total(a: str, b: str) -> Column:
        return F.sum(F.col(a) * F.col(b)).cast("double")

    sums = seen.where("week < 0").groupBy("ahead").agg(
        total("booked", "booked").alias("bb"), total("booked", "mean").alias("bm"), total("mean", "mean").alias("mm"), total("booked", "came").alias("bc"), total("mean", "came").alias("mc"))
    scale = F.col("bb") * F.col("mm") - F.col("bm") * F.col("bm")
    solved = scale > 1e-9 * F.col("bb") * F.col("mm")
    weights = sums.select("ahead", F.when(solved, (F.col("bc") * F.col("mm") - F.col("mc") * F.col("bm")) / scale).otherwise(0.0).alias("per_booking"),
                          F.when(solved, (F.col("mc") * F.col("bb") - F.col("bc") * F.col("bm")) / scale).otherwise(1.0).alias("per_mean"))
    expected = F.col("booked") * F.coalesce("per_booking", F.lit(0.0)) + F.col("mean") * F.coalesce("per_mean", F.lit(1.0))
    return seen.where("week >= 0").join(F.broadcast(weights), "ahead", "left").select(
        "branch_number", F.date_add(origin, F.col("week") * 7).alias("week_start"), F.greatest(expected, F.lit(0.0)).alias("expected_arrivals"))
