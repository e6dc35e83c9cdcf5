"""What was used and what is still out: meters per month, and lent supplies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import code, entry_supply
from lodgeflow.operators.ordering import previous_in_order
from lodgeflow.sources import model

ROOM = ["branch_number", "room_number"]


def _seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")


def monthly_utility_usage(meter_readings: DataFrame) -> DataFrame:
    """Electricity and water per room and calendar month, from its first reading's month to its last's.

    What a meter moved between two readings is spread evenly over the time between them; between readings of the
    same instant it belongs to that month. A meter that was reset counts backwards.
    """
    read = (model.readings(meter_readings).where("electricity_units is not null and water_units is not null")
            .select(*ROOM, F.struct("recorded_time", "reading_number").alias("at"), "recorded_time", "electricity_units", "water_units"))
    pairs = previous_in_order(read, ROOM, "at", ["recorded_time", "electricity_units", "water_units"])
    until, since = F.col("recorded_time"), F.coalesce("prev_recorded_time", "recorded_time")
    month = F.explode(F.sequence(F.trunc(F.to_date(since), "month"), F.trunc(F.to_date(until), "month"), F.expr("interval 1 month")))
    spread = pairs.select(
        *ROOM, since.alias("since"), until.alias("until"), month.alias("month"),
        *[F.coalesce(F.col(c) - F.col(f"prev_{c}"), F.lit(0)).alias(c) for c in ("electricity_units", "water_units")])
    start, end = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    whole = _seconds(F.col("since"), F.col("until"))
    share = F.when(whole == 0, 1.0).otherwise(_seconds(F.greatest("since", start), F.least("until", end)) / whole)
    return spread.groupBy(*ROOM, F.year("month").alias("year"), F.month("month").alias("month")).agg(
        F.sum(F.col("electricity_units") * share).alias("electricity"), F.sum(F.col("water_units") * share).alias("water"))


def overdue_returns(stock_entries: DataFrame, supplies: DataFrame) -> DataFrame:
    """Every withdrawal of a returnable supply with its units returned in time, returned late and still out.

    At each branch, a return gives back units of the earliest withdrawal that still has some out, then of the next;
    what is returned while nothing is out is ignored. Both are counted as running totals, so the units of a
    withdrawal are back once the returned total has passed them, and no entry is matched with another.
    """
    lent = supplies.where(code("supply_type") == "R").select("supply_number", "return_window_minutes")
    moved = (stock_entries.select("entry_number", "branch_number", entry_supply().alias("supply_number"), "quantity", "overseen_time", code("entry_type").alias("kind"))
             .where("quantity > 0 and kind in ('W', 'R')").dropDuplicates(["entry_number"]).join(F.broadcast(lent), "supply_number"))
    shelf = ["branch_number", "supply_number"]
    so_far = Window.partitionBy(*shelf).orderBy("overseen_time", "entry_number")

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("quantity").cast("long")).otherwise(0)).over(so_far)

    totals = moved.withColumns({"taken": total("W"), "given": total("R")})
    # Whatever the totals fell below zero by was returned with nothing out.
    ignored = F.greatest(F.max(F.col("given") - F.col("taken")).over(so_far), F.lit(0))
    back = totals.withColumn("back", F.col("given") - ignored)
    due = F.col("overseen_time") + F.make_dt_interval(mins=F.col("return_window_minutes"))
    taken = back.where("kind = 'W'").withColumn("due_time", due)
    returns = back.where("kind = 'R'").select(*shelf, F.col("overseen_time").alias("time"), F.lit(False).alias("asked"), "back")
    # A withdrawal is looked up at its due time, after returns of the same instant.
    asked = taken.select(*shelf, F.col("due_time").alias("time"), F.lit(True).alias("asked"), F.lit(0).cast("long").alias("back"), F.struct("entry_number", "overseen_time", "quantity", "taken").alias("entry"))
    by_time = Window.partitionBy(*shelf).orderBy(F.col("time").asc_nulls_last(), "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked = returns.unionByName(asked, allowMissingColumns=True).withColumns({"by_due": F.max("back").over(by_time), "in_all": F.max("back").over(Window.partitionBy(*shelf))}).where("asked")

    def of_entry(back_total: str) -> Column:
        return F.greatest(F.least(F.col(back_total) - F.col("entry.taken") + F.col("entry.quantity"), F.col("entry.quantity").cast("long")), F.lit(0).cast("long"))

    on_time, returned = of_entry("by_due"), of_entry("in_all")
    return looked.select("entry.entry_number", *shelf, F.col("entry.quantity").alias("quantity"), F.col("time").alias("due_time"),
                         on_time.alias("on_time"), (returned - on_time).alias("late"), (F.col("entry.quantity") - returned).cast("long").alias("still_out"))
