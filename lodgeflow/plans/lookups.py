"""Parameterised lookups.

Where a front desk asks about one key, these jobs take a DataFrame of probes
(or every key when none is given) and answer all of them in one plan. Range
conditions always ride on an equality key (see ``lodgeflow.operators.intervals``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import (age_at, code, day_boundaries, full_name, hour_boundaries,
                                 minute_boundaries, month_boundaries, norm_text, room_label, ts)
from lodgeflow.operators.intervals import covering, earliest_covering_bill
from lodgeflow.plans.common import (ACCOUNTANT, DEFAULT_AS_OF, check_window, distinct_ids,
                                    minus_months, position, sum_or_zero)
from lodgeflow.plans.reports import reserved_rooms
from lodgeflow.sources import model


def rental_at_time(rentals: DataFrame, probes: DataFrame) -> DataFrame:
    """For probes (probe_id, customer_num, probe_time): the customer's rentals covering the
    probe's date, comparing dates only. A probe may match several rentals or none."""
    stays = (rentals.select("rental_number", "start_time", "end_time",
                            F.explode(F.array_distinct("guests")).alias("customer_num"))
             .where(F.col("customer_num").isNotNull()))
    hits = covering(probes.select("probe_id", "customer_num", "probe_time"), stays,
                    ["customer_num"], F.to_date("probe_time"),
                    F.to_date("start_time"), F.to_date("end_time"))
    return hits.select("probe_id", "customer_num", "probe_time", "rental_number")


def bill_at_time(rentals: DataFrame, probes: DataFrame) -> DataFrame:
    """For probes (probe_id, rental_number, probe_time): the bill of the earliest-starting
    period of that rental covering the time (ties: lower bill)."""
    best = earliest_covering_bill(probes, "probe_id", model.periods(rentals),
                                  ["rental_number"], F.col("probe_time"))
    return probes.select("probe_id", "rental_number", "probe_time").join(best, "probe_id")


def last_bill_line(bills: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Highest line number of each bill, 1 when it has none."""
    out = bills.select("billing_number",
                       F.coalesce(F.array_max(F.transform("lines", lambda l: l["line_number"])),
                                  F.lit(1)).cast("int").alias("last_line"))
    if probes is not None:
        out = out.join(probes.select("billing_number").distinct(), "billing_number", "left_semi")
    return out


def returnable_on_hand(stock_entries: DataFrame, supplies: DataFrame,
                       branches: DataFrame) -> DataFrame:
    """On-hand quantity (returns + purchases - withdrawals) of every returnable supply at
    every branch, counting only entries filed under returning_supply_number.

    The returnable supplies come from the fixed supply catalogue; their list is
    attached to each branch as a scalar array and exploded, which is the
    branch-by-supply grid without a Cartesian join.
    """
    returnable = supplies.where(code("supply_type") == "R").select("supply_number")
    ids = returnable.agg(F.array_sort(F.collect_set("supply_number"))).scalar()
    grid = branches.select("branch_number", F.explode(ids).alias("supply_number"))
    e = model.distinct_entries(
        stock_entries.where(F.col("returning_supply_number").isNotNull())
        .select("entry_number", "branch_number", "returning_supply_number", "quantity", code("entry_type").alias("kind")), "kind")

    def term(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0))

    moves = (e.groupBy("branch_number", F.col("returning_supply_number").alias("supply_number"))
             .agg((term("R") + term("P") - term("W")).alias("on_hand")))
    return (grid.join(moves, ["branch_number", "supply_number"], "left")
            .select("branch_number", "supply_number",
                    F.coalesce("on_hand", F.lit(0)).cast("long").alias("on_hand")))


def employee_branch(staff: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """The branch each probed employee works at (every employee when no probes)."""
    out = staff.select("employee_num", "branch_number")
    if probes is not None:
        out = out.join(probes.select("employee_num").distinct(), "employee_num", "left_semi")
    return out


def branch_accountant(branches: DataFrame, staff: DataFrame) -> DataFrame:
    """Each branch's lowest-numbered accountant, with a reason where there is none."""
    acc = model.lowest_role_holder(staff, ACCOUNTANT, "accountant_num")
    return (branches.select("branch_number").join(acc, "branch_number", "left")
            .select("branch_number", "accountant_num",
                    F.when(F.col("accountant_num").isNull(), "no accountant").alias("reason")))


def branches_by_province(branches: DataFrame, staff: DataFrame, province: str | None) -> DataFrame:
    """Branches in ``province`` (trimmed, case ignored) with their headcount; unstaffed
    branches drop out and a null province gives no rows."""
    if province is None:
        return (branches.select("branch_number", "branch_name", "province")
                .withColumn("headcount", F.lit(0).cast("long")).where(F.lit(False)))
    b = branches.where(norm_text("province") == province.strip().lower()).select(
        "branch_number", "branch_name", "province")
    heads = staff.groupBy("branch_number").agg(F.count(F.lit(1)).alias("headcount"))
    return b.join(heads, "branch_number").select("branch_number", "branch_name", "province",
                                                 F.col("headcount").cast("long"))


def employee_search(staff: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    employee_num: int | Column | None = None, first: str | None = None,
                    last: str | None = None, branch: int | Column | None = None) -> DataFrame:
    """Employees matching the given filters; an omitted filter matches everything.

    Names take LIKE patterns compared ignoring case (not trimmed); number and
    branch match by equality.
    """
    out = staff
    if employee_num is not None:
        out = out.where(F.col("employee_num") == employee_num)
    if first is not None:
        out = out.where(F.col("first_name").ilike(first))
    if last is not None:
        out = out.where(F.col("last_name").ilike(last))
    if branch is not None:
        out = out.where(F.col("branch_number") == branch)
    return out.select("employee_num",
                      full_name("first_name", "middle_name", "last_name").alias("full_name"),
                      age_at("birth_date", ts(as_of)).alias("age"), "branch_number",
                      position("roles").alias("position"))


def recent_customer_rentals(rentals: DataFrame, window_end: dt.datetime = DEFAULT_AS_OF,
                            window_start: dt.datetime | None = None) -> DataFrame:
    """Customers whose last rental period ended in the window, with days since then and their
    rentals overlapping the window (only rentals that have a period).

    One grouped pass per customer computes the last end, the overlapping list
    and its count together.
    """
    if window_start is None:
        window_start = minus_months(window_end, 6)
    check_window(window_start, window_end)
    lo, hi = ts(window_start), ts(window_end)
    g = (rentals.select("rental_number", "start_time", "end_time",
                        F.array_max(F.transform("periods", lambda p: p["end_time"])).alias("last_end"),
                        (F.size("periods") > 0).alias("has_period"),
                        F.explode(F.array_distinct("guests")).alias("customer_num"))
         .where(F.col("customer_num").isNotNull()))
    overlap = (F.col("has_period") & (F.col("start_time") <= hi) & (F.col("end_time") >= lo))
    per = g.groupBy("customer_num").agg(
        F.max("last_end").alias("last_end"),
        F.array_sort(F.collect_set(F.when(overlap, F.col("rental_number")))).alias("hits"))
    return (per.where((F.col("last_end") >= lo) & (F.col("last_end") <= hi) & (F.size("hits") > 0))
            .select("customer_num",
                    day_boundaries(F.col("last_end"), hi).cast("int").alias("days_since"),
                    F.array_join(F.transform("hits", lambda x: x.cast("string")), ";").alias("rentals"),
                    F.size("hits").cast("long").alias("rental_count")))


def rental_guests(rentals: DataFrame, guests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  probes: DataFrame | None = None) -> DataFrame:
    """The guests of each probed rental (every rental when no probes) with name, age,
    profession, nationality, email and their distinct phones joined by ';'."""
    rg = model.rental_guests(rentals)
    if probes is not None:
        rg = rg.join(probes.select("rental_number").distinct(), "rental_number", "left_semi")
    phones = F.array_sort(F.array_distinct(F.filter("phones", lambda p: p.isNotNull())))
    people = guests.select(
        "customer_num", full_name("first_name", "middle_name", "last_name").alias("full_name"),
        age_at("birth_date", ts(as_of)).alias("age"), "profession", "nationality", "email",
        F.when(F.size(phones) > 0, F.array_join(phones, ";")).alias("phones"))
    return rg.join(people, "customer_num").select(
        "rental_number", "customer_num", "full_name", "age", "profession", "nationality",
        "email", "phones")


def expiring_rentals(rentals: DataFrame, guests: DataFrame,
                     window_start: dt.datetime = DEFAULT_AS_OF,
                     window_end: dt.datetime | None = None) -> DataFrame:
    """Rental periods ending in the window with room, expected end, booker and the hour
    boundaries from period end to window end."""
    if window_end is None:
        window_end = window_start + dt.timedelta(days=3)
    check_window(window_start, window_end)
    lo, hi = ts(window_start), ts(window_end)
    ends = F.filter(F.array_distinct(F.col("periods.end_time")), lambda e: (e >= lo) & (e <= hi))
    r = rentals.select("rental_number", "branch_number", "room_number",
                       F.col("end_time").alias("expected_end"), "booker_num", F.explode(ends).alias("period_end"))
    bookers = guests.select(F.col("customer_num").alias("booker_num"),
                            full_name("first_name", "middle_name", "last_name").alias("booker_name"))
    return (r.join(bookers, "booker_num")
            .select("rental_number", room_label("branch_number", "room_number").alias("room_label"),
                    "expected_end", "period_end",
                    hour_boundaries(F.col("period_end"), hi).cast("long").alias("remaining_hours"),
                    "booker_num", "booker_name"))


def free_rooms(branches: DataFrame, rentals: DataFrame, reservations: DataFrame,
               window_start: dt.datetime = DEFAULT_AS_OF,
               window_end: dt.datetime | None = None) -> DataFrame:
    """Rooms with no rental and no reservation overlapping the window (touching counts),
    ordered by room label descending as text."""
    if window_end is None:
        window_end = _plus_months(window_start, 3)
    check_window(window_start, window_end)
    lo, hi = ts(window_start), ts(window_end)
    rented = (rentals.where((F.col("start_time") <= hi) & (F.col("end_time") >= lo))
              .select("branch_number", "room_number"))
    held = reserved_rooms(reservations, lo, hi)
    return (model.rooms(branches)
            .join(rented, ["branch_number", "room_number"], "left_anti")
            .join(held, ["branch_number", "room_number"], "left_anti")
            .select("branch_number", "room_number",
                    room_label("branch_number", "room_number").alias("room_label"),
                    "room_floor", "room_size")
            .orderBy(F.col("room_label").desc()))


def _plus_months(t: dt.datetime, months: int) -> dt.datetime:
    return minus_months(t, -months)


def customer_rentals(rentals: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """All rentals of each probed customer (every listed guest when no probes) with type,
    deposit, dates, calendar months spanned and room label."""
    rg = (rentals.withColumn("customer_num", F.explode(F.array_distinct("guests")))
          .where(F.col("customer_num").isNotNull())
          .withColumn("room_label", room_label("branch_number", "room_number")))
    if probes is not None:
        rg = rg.join(probes.select("customer_num").distinct(), "customer_num", "left_semi")
    return rg.select(
        "customer_num", "rental_number", "rental_type", "deposit", "start_time", "end_time",
        month_boundaries("start_time", "end_time").alias("months"), "room_label")


def action_catalog(room_services: DataFrame) -> DataFrame:
    """Distinct (action_id, action_name) over all action lists, the lowest name per id."""
    acts = room_services.select(F.explode(F.concat("requested_actions", "routine_actions")).alias("a"))
    return (acts.where(F.col("a.action_id").isNotNull())
            .groupBy(F.col("a.action_id").alias("action_id"))
            .agg(F.min("a.action_name").alias("action_name")))


def rental_service_actions(room_services: DataFrame) -> DataFrame:
    """Per room service: category, action count, ``{id:"name"}`` list, times and minutes.

    A service's actions are its routine ones if any, else its requested ones;
    services with none give no row.
    """
    req = distinct_ids("requested_actions")
    rout = distinct_ids("routine_actions")
    svc = (room_services.select(
        "rental_number", "service_number", "start_time", "end_time",
        F.when(F.size(req) > 0, "Requested Service").otherwise("Routine Service").alias("category"),
        F.when(F.size(rout) > 0, rout).otherwise(req).alias("ids"))
        .where(F.size("ids") > 0))
    # The catalogue of some ten actions is one map, so names are looked up inside each row.
    names = action_catalog(room_services).agg(F.map_from_entries(F.collect_list(F.struct("action_id", "action_name")))).scalar()
    text = F.array_join(F.transform(F.array_sort("ids"), lambda a: F.concat(
        F.lit("{"), a.cast("string"), F.lit(':"'),
        F.coalesce(F.col("names")[a], F.lit("")), F.lit('"}'))), ",")
    return svc.withColumn("names", names).select(
        "rental_number", "service_number", "category",
        F.size("ids").cast("long").alias("action_count"), text.alias("actions"),
        "start_time", "end_time",
        minute_boundaries("start_time", "end_time").cast("long").alias("minutes"))


def branch_top_wage(payments: DataFrame, staff: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch, the payee of the largest wage payment made by one of the branch's
    managers (ties: lower employee), with the amount; compared exactly, within the branch."""
    mgr = model.managers(staff).select(F.col("employee_num").alias("manager_num"), "branch_number")
    wages = (payments.where(F.col("wage").isNotNull())
             .select(F.col("wage.manager_num").alias("manager_num"),
                     F.col("wage.employee_num").alias("employee_num"), "amount")
             .where(F.col("amount").isNotNull()))
    best = (wages.join(mgr, "manager_num")
            .groupBy("branch_number")
            .agg(F.max(F.struct("amount", (-F.col("employee_num")).alias("neg"),
                                "employee_num")).alias("b")))
    return (best.join(branches.select("branch_number"), "branch_number", "left_semi")
            .select("branch_number", F.col("b.employee_num").alias("employee_num"),
                    F.col("b.amount").cast("decimal(19,4)").alias("amount")))


def bill_payments(bills: DataFrame, payments: DataFrame, rental: int | None = None,
                  customer: int | None = None) -> DataFrame:
    """Per bill: billed, discount and paid totals, optionally for one rental or customer.

    Line totals are summed inside each bill row and the payment is joined once
    per bill, so nothing is multiplied by lines or guests.
    """
    b = bills
    if rental is not None:
        b = b.where(F.col("rental_number") == rental)
    if customer is not None:
        b = b.where(F.col("customer_num") == customer)
    b = b.select("rental_number", "billing_number", "customer_num", "transaction_number",
                 sum_or_zero(F.transform("lines", lambda l: l["amount"])).alias("billed"),
                 sum_or_zero(F.transform("lines", lambda l: l["discount"])).alias("discount"))
    paid = payments.select("transaction_number", F.col("amount").alias("transacted"))
    return b.join(paid, "transaction_number", "left").select(
        "rental_number", "billing_number", "customer_num", "billed", "discount",
        F.col("transacted").cast("decimal(19,4)"))
