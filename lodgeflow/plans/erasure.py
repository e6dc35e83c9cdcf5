"""Erasing the personal data of guests long gone, while keys, dates and money stay for bills and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.plans.common import DEFAULT_AS_OF, minus_months
from lodgeflow.session import store_reliably
from lodgeflow.sources.store import write_new

PERSONAL = ("first_name", "middle_name", "last_name", "nickname", "birth_date", "citizen_id", "email")
BOOKING = ("booking_first_name", "booking_middle_name", "booking_last_name", "booking_contact")


def last_seen(rentals: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per customer the latest date that a rental period or a reservation of theirs ends on."""
    ends = F.to_date(F.array_max(F.transform("periods", lambda p: p["end_time"])))
    stayed = rentals.select(F.explode(F.array_distinct(F.concat("guests", F.array("booker_num")))).alias("customer_num"), ends.alias("seen"))
    booked = reservations.select("customer_num", F.col("check_out_date").alias("seen"))
    return stayed.unionByName(booked).where("customer_num is not null").groupBy("customer_num").agg(F.max("seen").alias("last_seen"))


def erase_old_guests(guests: DataFrame, reservations: DataFrame, rentals: DataFrame, out: str,
                     as_of: dt.datetime = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    """Write ``guests`` and ``reservations`` anew under ``out``, without the personal data of guests last seen more than
    ``years`` ago and of equally old reservations that name no customer. Guests never seen are kept.

    Returns every guest as stored, with ``last_seen``, ``erased`` and the number of ``reservations_cleared``.
    """
    before = F.lit(minus_months(as_of, 12 * years).date())
    seen = store_reliably(last_seen(rentals, reservations), "last_seen")
    old = seen.where(F.col("last_seen") < before).select("customer_num", F.lit(True).alias("_old"))

    def emptied(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return df.withColumns({c: F.when(~F.col("_old"), F.col(c)) for c in columns})

    marked = guests.join(old, "customer_num", "left").withColumn("_old", F.coalesce("_old", F.lit(False)))
    lists = {c: F.when(F.col("_old"), F.array().cast(guests.schema[c].dataType)).otherwise(F.col(c)) for c in ("phones", "passports")}
    told = F.transform("feedback", lambda f: F.when(F.col("_old"), f.withField("description", F.lit(None).cast("string"))).otherwise(f))
    kept = write_new(emptied(marked.withColumns(lists).withColumn("feedback", told), PERSONAL).select(guests.columns), f"{out}/guests")

    nobody = F.col("customer_num").isNull() & (F.col("check_out_date") < before)
    booked = reservations.join(old, "customer_num", "left").withColumn("_old", F.coalesce(F.col("_old") | nobody, nobody))
    write_new(emptied(booked, BOOKING).select(reservations.columns), f"{out}/reservations")

    cleared = reservations.join(old, "customer_num", "left_semi").groupBy("customer_num").agg(F.count("*").alias("reservations_cleared"))
    return (kept.join(seen, "customer_num", "left").join(cleared, "customer_num", "left")
            .select("customer_num", "last_seen", F.coalesce(F.col("last_seen") < before, F.lit(False)).alias("erased"), "first_name", "last_name", "birth_date",
                    "citizen_id", "email", "phones", "nationality", F.coalesce("reservations_cleared", F.lit(0)).cast("long").alias("reservations_cleared")))
