"""Free nights of every room, found once for all date searches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.intervals import covering
from lodgeflow.plans.common import DEFAULT_AS_OF
from lodgeflow.sources import model

ROOM = ["branch_number", "room_number"]


def taken_nights(rentals: DataFrame, reservations: DataFrame) -> DataFrame:
    """Stays as room, first night and the date after the last: rental periods by their dates, and reserved rooms."""
    rented = model.periods(rentals).select(*ROOM, F.to_date("start_time").alias("start"), F.to_date("end_time").alias("end"))
    reserved = reservations.select(F.col("check_in_date").alias("start"), F.col("check_out_date").alias("end"), F.explode("rooms").alias("r"))
    return rented.unionByName(reserved.select("r.branch_number", "r.room_number", "start", "end")).where("start < end")


def vacancy_calendar(branches: DataFrame, rentals: DataFrame, reservations: DataFrame,
                     first: dt.date = DEFAULT_AS_OF.date(), nights: int = 365) -> DataFrame:
    """Every longest stretch of free nights of every room within ``nights`` from ``first`` on: ``free_from``, ``free_until``
    (the date after its last night) and ``free_nights``. A room without a free night has no row.

    Stays are swept in order of their first night, and a stretch is free where the next stay starts after all
    earlier ones have ended. Stays of one room that start together are one row, so a room has at most one per night.
    """
    start, end = F.lit(first), F.lit(first + dt.timedelta(days=nights))
    rooms = model.rooms(branches).select(*ROOM).distinct()
    stays = taken_nights(rentals, reservations).where((F.col("start") < end) & (F.col("end") > start))
    held = stays.join(rooms, ROOM, "left_semi").groupBy(*ROOM, F.greatest("start", start).alias("start")).agg(F.max(F.least("end", end)).alias("end"))
    earlier = Window.partitionBy(*ROOM).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    swept = held.unionByName(rooms.withColumns({"start": end, "end": end})).withColumn("free_from", F.coalesce(F.max("end").over(earlier), start))
    return swept.where("start > free_from").select(*ROOM, "free_from", F.col("start").alias("free_until"), F.date_diff("start", "free_from").alias("free_nights"))


def free_for(calendar: DataFrame, searches: DataFrame) -> DataFrame:
    """The rooms free on all nights of each search (``search_id``, ``check_in``, ``check_out``), from a stored calendar."""
    found = covering(searches, calendar, [], F.col("check_in"), F.col("free_from"), F.col("free_until"))
    return found.where(F.col("check_out") <= F.col("free_until")).select("search_id", *ROOM)
