"""Flat views of the nested lists held by the operations tables.

Each function is a narrow ``explode`` (no shuffle). Copies in the append-only
tables (stock entries, meter readings) are removed by key here, once, so every
job counts a re-sent row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rooms(branches: DataFrame) -> DataFrame:
    """One row per room: branch_number, branch_name, province, room_number, room_size, room_floor, objects."""
    return (branches
            .select("branch_number", "branch_name", "province", F.explode("rooms").alias("r"))
            .select("branch_number", "branch_name", "province",
                    F.col("r.room_number").alias("room_number"),
                    F.col("r.room_size").alias("room_size"),
                    F.col("r.room_floor").alias("room_floor"),
                    F.col("r.objects").alias("objects")))


def room_objects(branches: DataFrame) -> DataFrame:
    """One row per room object with its room."""
    return (rooms(branches)
            .select("branch_number", "room_number", F.explode("objects").alias("o"))
            .select("branch_number", "room_number", "o.*"))


def branch_phones(branches: DataFrame) -> DataFrame:
    return branches.select("branch_number", F.explode("phones").alias("phone"))


def periods(rentals: DataFrame) -> DataFrame:
    """One row per rental period with its 1-based position and the rental's room."""
    return (rentals
            .select("rental_number", "branch_number", "room_number",
                    F.posexplode("periods").alias("pos", "p"))
            .select("rental_number", "branch_number", "room_number",
                    (F.col("pos") + 1).alias("period_pos"),
                    F.col("p.start_time").alias("start_time"),
                    F.col("p.end_time").alias("end_time"),
                    F.col("p.period_category").alias("period_category"),
                    F.col("p.fee").alias("fee"),
                    F.col("p.billing_number").alias("billing_number"),
                    F.col("p.line_number").alias("line_number")))


def rental_guests(rentals: DataFrame) -> DataFrame:
    """Distinct (rental_number, customer_num) guest rows, null guests dropped.

    The dedup is per rental, inside the row (``array_distinct``), so no shuffle.
    """
    return (rentals
            .select("rental_number", F.explode(F.array_distinct("guests")).alias("customer_num"))
            .where(F.col("customer_num").isNotNull()))


def bill_lines(bills: DataFrame) -> DataFrame:
    """One row per bill line with the bill's keys."""
    return (bills
            .select("billing_number", "rental_number", "customer_num", "transaction_number",
                    F.explode("lines").alias("l"))
            .select("billing_number", "rental_number", "customer_num", "transaction_number", "l.*"))


def damages(inspections: DataFrame) -> DataFrame:
    """One row per damage with its inspection's keys; ``maintenance`` stays a struct."""
    return (inspections
            .select("inspection_number", "rental_number", F.explode("damages").alias("d"))
            .select("inspection_number", "rental_number", "d.*"))


def tasks(inspections: DataFrame) -> DataFrame:
    """One row per maintenance task (the maintenance struct of each damage)."""
    return (damages(inspections)
            .where(F.col("maintenance").isNotNull())
            .select("inspection_number", "damage_number", "maintenance.*"))


def feedback(guests: DataFrame) -> DataFrame:
    return (guests.select("customer_num", F.explode("feedback").alias("f"))
            .select("customer_num", "f.*"))


def passports(guests: DataFrame) -> DataFrame:
    return (guests.select("customer_num", F.explode("passports").alias("p"))
            .select("customer_num", "p.*"))


def visas(guests: DataFrame) -> DataFrame:
    return (passports(guests)
            .select("customer_num", "passport_number", F.explode("visas").alias("v"))
            .select("customer_num", "passport_number", "v.*"))


def staff_roles(staff: DataFrame) -> DataFrame:
    """Distinct (employee_num, branch_number, role) rows."""
    return (staff.select("employee_num", "branch_number",
                         F.explode(F.array_distinct("roles")).alias("role"))
            .where(F.col("role").isNotNull()))


def managers(staff: DataFrame) -> DataFrame:
    return staff.where(F.array_contains("roles", "Manager"))


def lowest_role_holder(staff: DataFrame, role: str, alias: str) -> DataFrame:
    """Per branch, the lowest employee_num holding ``role`` (one row per branch that has one)."""
    return (staff.where(F.array_contains("roles", role))
            .groupBy("branch_number").agg(F.min("employee_num").alias(alias)))


def entries(stock_entries: DataFrame) -> DataFrame:
    """Ledger entries with re-sent copies removed (copies share entry_number)."""
    return stock_entries.dropDuplicates(["entry_number"])


def distinct_entries(entries: DataFrame, *text: str) -> DataFrame:
    """Filtered and projected ledger entries with re-sent copies removed.

    Copies are identical, so jobs filter first. Naming the ``text`` columns here makes them
    grouping keys, which lets Spark hash the ledger instead of sorting it.
    """
    return entries.dropDuplicates(["entry_number", *text])


def readings(meter_readings: DataFrame) -> DataFrame:
    """Meter readings with re-sent copies removed (copies share reading_number)."""
    return meter_readings.dropDuplicates(["reading_number"])
