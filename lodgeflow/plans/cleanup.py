"""Data repair and enrichment jobs.

Each returns the repaired (or enriched) table; ``repair_tables`` runs the whole
repair in its fixed order and writes every repaired table to a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import age_at, code, full_name, room_label, ts
from lodgeflow.operators.patching import apply_patches
from lodgeflow.operators.selection import nth_smallest
from lodgeflow.plans.common import DEFAULT_AS_OF
from lodgeflow.session import store_reliably
from lodgeflow.sources import model


def reassign_employees(staff: DataFrame, patches: DataFrame) -> DataFrame:
    """Move employees named in (employee_num, branch_number) patches to their new branch."""
    return apply_patches(staff, patches, ["employee_num"], ["branch_number"])


def backfill_maintenance_requester(inspections: DataFrame, staff: DataFrame) -> DataFrame:
    """Every task's requester becomes the lowest employee in its employees list (null
    with none); ``violation`` flags tasks whose requester is null or not on the staff."""
    t = model.tasks(inspections).select(
        "maintenance_number", F.array_min("employees").alias("requester_num"))
    known = staff.select(F.col("employee_num").alias("requester_num"), F.lit(True).alias("_known"))
    return t.join(known, "requester_num", "left").select(
        "maintenance_number", "requester_num",
        (F.col("requester_num").isNull() | F.col("_known").isNull()).alias("violation"))


def _cap_phones(df: DataFrame, owner: str, k: int) -> DataFrame:
    kept = F.slice(F.array_sort(F.array_distinct(F.filter("phones", lambda p: p.isNotNull()))), 1, k)
    return df.select(owner, F.explode(kept).alias("phone"))


def cap_customer_phones(guests: DataFrame, k: int = 3) -> DataFrame:
    """At most ``k`` phones per customer, the lowest-sorting distinct ones."""
    return _cap_phones(guests, "customer_num", k)


def cap_employee_phones(staff: DataFrame, k: int = 3) -> DataFrame:
    """At most ``k`` phones per employee, the lowest-sorting distinct ones."""
    return _cap_phones(staff, "employee_num", k)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rewrite ``df`` to ``schema``: columns in its order, each cast to its type (widening
    without loss), missing columns added as nulls, every column nullable."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src).cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def meter_readings_v2_schema(meter_readings: DataFrame) -> T.StructType:
    """Meter readings with decimal(19,4) meters and a nullable utility_cost_number link."""
    fields = []
    for f in meter_readings.schema.fields:
        dtype = T.DecimalType(19, 4) if f.name in ("electricity_units", "water_units") else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    fields.append(T.StructField("utility_cost_number", T.LongType(), True))
    return T.StructType(fields)


def relabel_entry_sample(stock_entries: DataFrame, percent: int = 54, seed: int = 42) -> DataFrame:
    """Relabel a seeded ``percent`` of distinct ledger entries, rounded up, as 'W'.

    Entries are taken in order of the hex MD5 of '<seed>-<entry_number>' (ties by
    entry_number), ceil(n * percent / 100) of them. The last one is found by counting digits, so the
    ledger is never ordered.
    """
    e = store_reliably(model.distinct_entries(stock_entries.select("entry_number", "entry_type"), "entry_type"), "entries")
    order_key = F.concat(F.md5(F.concat(F.lit(f"{seed}-"), F.col("entry_number").cast("string"))),
                         F.lpad(F.col("entry_number").cast("string"), 20, "0"))
    last = nth_smallest(e.select(order_key.alias("order")), "order", -(-e.count() * int(percent) // 100))
    return e.select("entry_number", F.when(order_key <= F.lit(last), F.lit("W")).otherwise(F.col("entry_type")).alias("entry_type"))


def repair_entry_quantities(stock_entries: DataFrame, fill: int = 5) -> DataFrame:
    """Repair quantities in three ordered steps: clear where no supply, fill entries filed
    only under a returnable supply, double returns. Not idempotent."""
    e = model.entries(stock_entries)
    q = F.when(F.col("supply_number").isNull(), F.lit(None)).otherwise(F.col("quantity"))
    q = F.when(F.col("supply_number").isNull() & F.col("returning_supply_number").isNotNull(),
               F.lit(fill)).otherwise(q)
    q = F.when(code("entry_type") == "R", q * 2).otherwise(q)
    return e.withColumn("quantity", q.cast("int"))


def realign_transaction_times(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """For payments that pay bills: paid_time = newest bill time + 30 min, created_time =
    old paid_time - 30 min, modified_time = old created_time; all read old values."""
    newest = (bills.where(F.col("transaction_number").isNotNull())
              .groupBy("transaction_number").agg(F.max("created_time").alias("_bill_time")))
    half = F.expr("INTERVAL 30 MINUTES")
    j = payments.join(newest, "transaction_number", "left")
    billed = F.col("_bill_time").isNotNull()
    out = []
    for c in payments.columns:
        if c == "paid_time":
            out.append(F.when(billed, F.col("_bill_time") + half).otherwise(F.col(c)).alias(c))
        elif c == "created_time":
            out.append(F.when(billed, F.col("paid_time") - half).otherwise(F.col(c)).alias(c))
        elif c == "modified_time":
            out.append(F.when(billed, F.col("created_time")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def sync_inspection_rooms(inspections: DataFrame, rentals: DataFrame) -> DataFrame:
    """Overwrite each inspection's branch and room with its rental's (null when unknown)."""
    r = rentals.select("rental_number", F.col("branch_number").alias("_b"),
                       F.col("room_number").alias("_r"))
    j = inspections.join(r, "rental_number", "left")
    return j.select(*[F.col("_b").alias(c) if c == "branch_number"
                      else F.col("_r").alias(c) if c == "room_number" else F.col(c)
                      for c in inspections.columns])


# Stray maintenance category labels and the standard category each maps to.
CATEGORY_MAPPING = {
    "misc": "Repairing",
    "TBD": "Repairing",
    "General": "Repairing",
    "N/A": "Repairing",
    "repairing": "Repairing",
    "Replacing parts ": "Replacing Parts",
}


def remap_maintenance_categories(inspections: DataFrame,
                                 mapping: dict[str, str] | None = None) -> DataFrame:
    """Replace a task's category when it equals a mapped label exactly."""
    mapping = CATEGORY_MAPPING if mapping is None else mapping
    cat = F.col("category")
    new = cat
    for old, std in mapping.items():
        new = F.when(cat == F.lit(old), F.lit(std)).otherwise(new)
    return model.tasks(inspections).withColumn("category", new)


def recompute_rental_ends(rentals: DataFrame) -> DataFrame:
    """Each rental's end becomes its last period's end cut to midnight; null without periods."""
    last = F.array_max(F.transform("periods", lambda p: p["end_time"]))
    return rentals.withColumn("end_time", F.to_date(last).cast("timestamp_ntz"))


def patch_room_objects(branches: DataFrame, patches: DataFrame) -> DataFrame:
    """Set moved_in_time, and the model when the patch names one, of listed room objects."""
    objs = model.room_objects(branches)
    p = patches.select("object_number", F.col("moved_in_time").alias("_moved"),
                       F.col("model_id").alias("_model"), F.lit(True).alias("_hit"))
    j = objs.join(p, "object_number", "left")
    return j.select(*[
        F.when(F.col("_hit"), F.col("_moved")).otherwise(F.col(c)).alias(c) if c == "moved_in_time"
        else F.coalesce(F.col("_model"), F.col(c)).alias(c) if c == "model_id"
        else F.col(c) for c in objs.columns])


def label_ages(guests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole customer table with each customer's age in whole years at ``as_of``."""
    return guests.withColumn("age", age_at("birth_date", ts(as_of)))


def label_names_and_rooms(reservations: DataFrame) -> DataFrame:
    """Every distinct reserved room of every reservation with the booker's formatted name
    and the room label."""
    r = reservations.select(
        "reservation_number",
        full_name("booking_first_name", "booking_middle_name", "booking_last_name").alias("booking_name"),
        F.explode(F.array_distinct("rooms")).alias("room"))
    return r.select("reservation_number", F.col("room.branch_number").alias("branch_number"),
                    F.col("room.room_number").alias("room_number"), "booking_name",
                    room_label("room.branch_number", "room.room_number").alias("room_label"))
