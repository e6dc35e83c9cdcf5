"""Who is who: guests registered more than once, and people looked up by a name that may be misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import full_name
from lodgeflow.operators.components import connected_components
from lodgeflow.operators.spelling import spelled, within_one_edit
from lodgeflow.session import store_reliably


def guest_identities(guests: DataFrame) -> DataFrame:
    """Per guest: the lowest customer number of the same person, and how often that person is registered.

    Two guests are the same person when they share a citizen id, a passport number or an email, or were born on the same
    day with first and last names at most one edit apart; also through others. Text is compared
    trimmed and without case, and null or blank text matches nothing.
    """
    people = store_reliably(guests.select(
        "customer_num", "birth_date", spelled("first_name").alias("first"), spelled("last_name").alias("last"),
        F.concat(F.array(F.struct(F.lit("citizen").alias("kind"), spelled("citizen_id").alias("value")), F.struct(F.lit("email").alias("kind"), spelled("email").alias("value"))),
                 F.transform("passports", lambda p: F.struct(F.lit("passport").alias("kind"), spelled(p["passport_number"]).alias("value")))).alias("marks")), "people")
    # Guests with the same mark are linked to the lowest of them, so a mark that very many share makes one link each.
    # The stored file is far smaller than its rows, so Spark would broadcast tables that don't fit: hence the merge joins.
    marks = people.select("customer_num", F.inline("marks")).where("value is not null")
    names = people.dropna(subset=["birth_date", "first", "last"]).groupBy("birth_date", "first", "last").agg(F.min("customer_num").alias("lowest"))
    shared = marks.join(marks.groupBy("kind", "value").agg(F.min("customer_num").alias("lowest")).hint("merge"), ["kind", "value"])
    alike = within_one_edit(names, names, ["first", "last"], ["birth_date"]).where("a.lowest < b.lowest")
    links = (shared.select(F.col("customer_num").alias("a"), F.col("lowest").alias("b"))
             .unionByName(people.join(names.hint("merge"), ["birth_date", "first", "last"]).select(F.col("customer_num").alias("a"), F.col("lowest").alias("b")))
             .unionByName(alike.select("a.lowest", "b.lowest").toDF("a", "b")))
    roots = connected_components(links).select(F.col("node").alias("customer_num"), F.col("root").alias("person_num"))
    persons = guests.select("customer_num").join(roots, "customer_num", "left").withColumn("person_num", F.coalesce("person_num", "customer_num"))
    sizes = persons.groupBy("person_num").agg(F.count("*").alias("registrations"))
    return persons.join(sizes, "person_num").select("customer_num", "person_num", "registrations")


def employees_named(staff: DataFrame, probes: DataFrame) -> DataFrame:
    """Employees whose first and last names are each at most one edit from those of a probe (``probe_id``,
    ``first_name``, ``last_name``), with the number of names that differ."""
    def named(df: DataFrame, key: str) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("key"), spelled("first_name").alias("first"), spelled("last_name").alias("last"))

    found = within_one_edit(named(probes, "probe_id"), named(staff, "employee_num"), ["first", "last"])
    differing = sum(F.when(F.col(f"a.{n}") == F.col(f"b.{n}"), 0).otherwise(1) for n in ("first", "last"))
    names = staff.select("employee_num", full_name("first_name", "middle_name", "last_name").alias("full_name"), "branch_number")
    return (found.select(F.col("a.key").alias("probe_id"), F.col("b.key").alias("employee_num"), differing.alias("differing"))
            .join(names, "employee_num").select("probe_id", "employee_num", "full_name", "branch_number", "differing"))
