"""Audits: reports of rows that break the data set's rules or need a human look."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import code, entry_supply
from lodgeflow.plans.common import ACCOUNTANT
from lodgeflow.sources import model


def audit_accountant_coverage(branches: DataFrame, staff: DataFrame) -> DataFrame:
    """Each branch's accountants; a branch with none shows one row with a null accountant."""
    acc = (staff.where(F.array_contains("roles", ACCOUNTANT))
           .select("branch_number", F.col("employee_num").alias("accountant_num")))
    return branches.select("branch_number").join(acc, "branch_number", "left")


def audit_phone_counts(guests: DataFrame, staff: DataFrame, k: int = 3) -> DataFrame:
    """Customers and employees holding more than ``k`` distinct phone numbers."""
    def over(df, kind, key):
        n = F.size(F.array_distinct(F.filter("phones", lambda p: p.isNotNull())))
        return (df.select(F.lit(kind).alias("owner_kind"), F.col(key).alias("owner_num"),
                          n.cast("long").alias("phones"))
                .where(F.col("phones") > k))
    return over(guests, "customer", "customer_num").unionByName(over(staff, "employee", "employee_num"))


def audit_withdrawn_totals(stock_entries: DataFrame) -> DataFrame:
    """Withdrawn quantity per supply across branches; entries with no supply form a null group."""
    w = model.distinct_entries(stock_entries.where(code("entry_type") == "W")
                               .select("entry_number", "quantity", entry_supply().alias("supply_number")))
    return (w.groupBy("supply_number")
            .agg(F.sum("quantity").cast("long").alias("withdrawn"),
                 F.count(F.lit(1)).alias("withdrawals")))


def audit_entry_types(stock_entries: DataFrame) -> DataFrame:
    """Distinct ledger entries per entry type exactly as stored."""
    return (model.distinct_entries(stock_entries.select("entry_number", "entry_type"), "entry_type").groupBy("entry_type")
            .agg(F.count(F.lit(1)).alias("entries")))


def audit_transaction_years(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Bill-paying transactions per year of payment."""
    billed = bills.where(F.col("transaction_number").isNotNull()).select("transaction_number")
    return (payments.join(billed, "transaction_number", "left_semi")
            .groupBy(F.year("paid_time").alias("year"))
            .agg(F.countDistinct("transaction_number").alias("transactions")))


def audit_inspection_rooms(inspections: DataFrame, rentals: DataFrame) -> DataFrame:
    """Each inspection's room beside its rental's room, flagging mismatches (nulls equal)."""
    r = rentals.select("rental_number", F.col("branch_number").alias("rental_branch"),
                       F.col("room_number").alias("rental_room"))
    return inspections.join(r, "rental_number", "left").select(
        "inspection_number", "branch_number", "room_number", "rental_branch", "rental_room",
        (F.col("branch_number").eqNullSafe(F.col("rental_branch"))
         & F.col("room_number").eqNullSafe(F.col("rental_room"))).alias("same"))


def audit_maintenance_categories(inspections: DataFrame) -> DataFrame:
    """Distinct maintenance categories exactly as stored, with their task counts."""
    return model.tasks(inspections).groupBy("category").agg(F.count(F.lit(1)).alias("tasks"))


def dec(c: str):
    """A key column written in decimal."""
    return F.col(c).cast("string")


def _dupes(df: DataFrame, rule: str, key_value) -> DataFrame:
    return (df.groupBy(key_value.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(rule).alias("rule"), "key_value", "rows"))


def _orphans(df: DataFrame, rule: str, key_value) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), key_value.alias("key_value"), F.lit(1).cast("long").alias("rows"))


def audit_constraints(branches: DataFrame, bills: DataFrame, stock_entries: DataFrame,
                      rentals: DataFrame, guests: DataFrame, payments: DataFrame,
                      inspections: DataFrame) -> DataFrame:
    """Rows breaking the unique, referential and not-null rules, one row per offending key.

    Unique rules report the key and its stored row count; referential and
    not-null rules report the offending row's own key.
    """
    lines = model.bill_lines(bills)
    parts = [
        _dupes(branches, "branch_name_unique", F.col("branch_name")),
        _dupes(lines, "bill_line_unique",
               F.concat_ws(":", dec("billing_number"), dec("line_number"))),
        _dupes(stock_entries, "entry_unique", dec("entry_number")),
        _orphans(rentals.join(guests.select(F.col("customer_num").alias("booker_num")),
                              "booker_num", "left_anti"),
                 "booker_exists", dec("rental_number")),
        _orphans(bills.where(F.col("transaction_number").isNotNull())
                 .join(payments.select("transaction_number"), "transaction_number", "left_anti"),
                 "payment_exists", dec("billing_number")),
        _orphans(model.tasks(inspections).where(F.col("requester_num").isNull())
                 .select("maintenance_number").distinct(),
                 "requester_filled", dec("maintenance_number")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
