"""Keyed bulk updates: a DataFrame of patches applied to one table.

Every update derives a new table (one row per stored row) through the shared
patch join; writing it goes to a new location (``lodgeflow.sources.store``),
never over the table being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import code, entry_supply, room_label
from lodgeflow.operators.patching import apply_patches
from lodgeflow.sources import model


def update_payroll_amounts(payments: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (transaction_number, amount) patches to wage payments only; bill payments
    never change. Returns the whole new payments table."""
    return apply_patches(payments, patches, ["transaction_number"], ["amount"], where=F.col("wage").isNotNull())


def update_customer_contacts(guests: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (customer_num, profession, email) patches to guests."""
    return apply_patches(guests, patches, ["customer_num"], ["profession", "email"])


def update_return_windows(supplies: DataFrame, stock_entries: DataFrame,
                          patches: DataFrame) -> DataFrame:
    """Apply (supply_number, return_window_minutes) patches to returnable supplies that
    are the supply of at least one ledger entry."""
    in_ledger = (stock_entries.select(entry_supply().alias("supply_number"))
                 .where(F.col("supply_number").isNotNull()).distinct())
    eligible = (supplies.where(code("supply_type") == "R").select("supply_number")
                .join(in_ledger, "supply_number", "left_semi"))
    return apply_patches(supplies, patches, ["supply_number"], ["return_window_minutes"],
                         eligible=eligible)


def update_room_sizes(branches: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (room_label, room_size) patches to every room whose computed label matches.

    Labels can collide across branches (3/1101 and 31/101 both read 31101);
    every room with the label takes the patch. Returns the room table.
    """
    rooms = (model.rooms(branches)
             .withColumn("room_label", room_label("branch_number", "room_number"))
             .drop("objects"))
    return apply_patches(rooms, patches, ["room_label"], ["room_size"])


def update_maintenance_status(inspections: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (maintenance_number, status) patches to maintenance tasks (each is tied to an
    inspection through its damage). Returns the task table."""
    return apply_patches(model.tasks(inspections), patches, ["maintenance_number"], ["status"])


def update_check_in_dates(reservations: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (reservation_number, check_in_date) patches to reservations holding a room."""
    return apply_patches(reservations, patches, ["reservation_number"], ["check_in_date"],
                         where=F.size("rooms") > 0)


def update_feedback(guests: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (feedback_number, description, satisfaction, status) patches to feedback."""
    return apply_patches(model.feedback(guests), patches, ["feedback_number"],
                         ["description", "satisfaction", "status"])
