"""Bookings carried over with everything that hangs on them: reserved rooms, and the stays they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.intake import IntakeResult, number_accepted, with_verdict
from lodgeflow.operators.numbering import max_of


def book_with_stays(reservations: DataFrame, rentals: DataFrame, requests: DataFrame, stays: DataFrame) -> IntakeResult:
    """Add reservations (``requests``) and the rentals that name them (``stays``) under new numbers.

    Requests and stays have the columns of the two tables, their own numbers included, which only link them and
    set the order of the new ones. Rooms, guests and periods stay inside their rows. The outcome has one row per
    new row: kind, old_number, new_number and reservation_number, the new number of the reservation it is or names.
    """
    booked = number_accepted(with_verdict(requests.withColumnRenamed("reservation_number", "old_number")), "old_number",
                             max_of(reservations, "reservation_number"), "reservation_number")
    links = booked.select(F.col("old_number").alias("reservation_number"), F.col("reservation_number").alias("_new"))
    opened = with_verdict(stays.withColumnRenamed("rental_number", "old_number").join(links, "reservation_number")
                          .withColumn("reservation_number", F.col("_new")).drop("_new"))
    opened = number_accepted(opened, "old_number", max_of(rentals, "rental_number"), "rental_number")

    def outcome(rows: DataFrame, kind: str, number: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), "old_number", F.col(number).alias("new_number"), "reservation_number")

    both = outcome(booked, "reservation", "reservation_number").unionByName(outcome(opened, "rental", "rental_number"))
    return IntakeResult(both, {"reservations": booked.select(*reservations.columns), "rentals": opened.select(*rentals.columns)})
