"""Batch intake jobs: a DataFrame of requests in, outcomes and new table rows out.

A front desk would register one branch, hire one employee or book one room
service at a time. Here a day's requests run as one set-based job: each
request gets a verdict (accepted, or the first reason it fails), accepted
requests are numbered after the existing table in request_id order, and every
table the request touches gets its new rows. ``commit_intake`` persists the
numbered outcome first and then appends the new rows, so a retry after a stop
reuses the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import (age_at, code, day_boundaries, full_name, norm_text, room_floor,
                                 room_label, ts)
from lodgeflow.operators.intake import (IntakeResult, number_accepted, number_accepted_as,
                                        number_lines, with_verdict)
from lodgeflow.operators.intervals import earliest_covering_bill
from lodgeflow.operators.numbering import max_of, position_by
from lodgeflow.operators.ordering import previous_in_order
from lodgeflow.plans.common import ACCOUNTANT, CLEANER, DEFAULT_AS_OF, MANAGER, SECURITY
from lodgeflow.sources import model



def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _thirty_days():
    return F.expr("INTERVAL 30 DAYS")


MONTHLY_FEE = 6000
DAILY_FEE = 500
PENDING = "Pending"
RENTAL_FEE = "Rental Fee"


def _pending_line(df: DataFrame, name, amount, at, line_number=None,
                  discount=None, employee=None, also: list[str] | None = None) -> DataFrame:
    """New bill-line rows: one Pending line per row of ``df`` (line 1, discount 0 unless given), with columns ``also`` of ``df``."""
    line_number = F.lit(1) if line_number is None else line_number
    discount = F.lit(0) if discount is None else discount
    employee = F.lit(None) if employee is None else employee
    return df.select(
        *(also or []), "billing_number", line_number.cast("int").alias("line_number"),
        F.lit(name).alias("line_name") if isinstance(name, str) else name.alias("line_name"),
        amount.cast("decimal(19,4)").alias("amount"), F.lit(PENDING).alias("status"),
        at.alias("line_time"), discount.cast("decimal(19,4)").alias("discount"),
        employee.cast("long").alias("employee_num"), at.alias("recorded_time"))


# Property and staff

def add_branches(branches: DataFrame, requests: DataFrame) -> IntakeResult:
    """Register new branches with their phone, rejecting names already in use.

    A name is in use when it equals (trimmed, case ignored) an existing name
    or the name of an accepted request with a lower request_id.
    """
    norm = norm_text("branch_name")
    taken = branches.select(norm.alias("_name")).where(F.col("_name").isNotNull()).distinct() \
        .withColumn("_taken", F.lit(True))
    first = (requests.where(norm.isNotNull())
             .groupBy(norm.alias("_name")).agg(F.min("request_id").alias("_first")))
    r = (requests.withColumn("_name", norm)
         .join(taken, "_name", "left").join(first, "_name", "left"))
    r = with_verdict(r, (F.col("_taken") | (F.col("request_id") != F.col("_first")), "duplicate name"))
    r = number_accepted(r, "request_id", max_of(branches, "branch_number"), "branch_number")
    outcome = r.select("request_id", "branch_number", "branch_name", "phone", "accepted", "reason")
    acc = r.where("accepted")
    new_branches = acc.select(
        "branch_number", "branch_name", "building_number", "street_name", "subdistrict",
        "district", "province", "postal_code", "branch_email",
        F.when(F.col("phone").isNotNull(), F.array("phone")).otherwise(F.array().cast("array<string>")).alias("phones"),
        F.array().cast(branches.schema["rooms"].dataType).alias("rooms"))
    return IntakeResult(outcome, {"branches": new_branches})


def add_rooms(branches: DataFrame, requests: DataFrame) -> IntakeResult:
    """Add rooms, deriving floor and label; a (branch, room) that exists is rejected."""
    existing = model.rooms(branches).select("branch_number", "room_number").distinct() \
        .withColumn("_exists", F.lit(True))
    r = requests.join(existing, ["branch_number", "room_number"], "left")
    r = with_verdict(r, (F.col("_exists"), "room exists"))
    outcome = r.select("branch_number", "room_number", "room_size", "accepted", "reason",
                       room_floor("room_number").alias("room_floor"),
                       room_label("branch_number", "room_number").alias("room_label"))
    new_rooms = outcome.where("accepted").drop("accepted", "reason")
    return IntakeResult(outcome, {"rooms": new_rooms})


def add_employees(staff: DataFrame, branches: DataFrame, requests: DataFrame) -> IntakeResult:
    """Hire employees with a phone and role, numbering them after the existing staff.

    Only Manager, Accountant and Cleaning Personnel become role rows; any
    other or missing role is security staff.
    """
    known = branches.select("branch_number", F.lit(True).alias("_branch"))
    r = requests.join(known, "branch_number", "left")
    r = with_verdict(r, (F.col("_branch").isNull(), "unknown branch"),
                     (F.col("first_name").isNull() | F.col("last_name").isNull(), "missing name"))
    r = number_accepted(r, "request_id", max_of(staff, "employee_num"), "employee_num")
    outcome = r.select(
        "request_id", "employee_num",
        full_name("first_name", "middle_name", "last_name").alias("full_name"),
        "branch_number", F.coalesce("role", F.lit(SECURITY)).alias("position"),
        "daily_wage", "accepted", "reason")
    acc = r.where("accepted")
    scalar = [f.name for f in staff.schema.fields
              if f.name not in ("roles", "phones", "shifts") and f.name in acc.columns]
    roles = F.when(F.col("role").isin(MANAGER, ACCOUNTANT, CLEANER), F.array("role")) \
        .otherwise(F.array().cast("array<string>"))
    new_staff = acc.select(*scalar, roles.alias("roles"),
                           F.when(F.col("phone").isNotNull(), F.array("phone"))
                           .otherwise(F.array().cast("array<string>")).alias("phones"),
                           F.array().cast(staff.schema["shifts"].dataType).alias("shifts"))
    return IntakeResult(outcome, {"staff": new_staff,
                                  "staff_roles": acc.where(F.col("role").isin(MANAGER, ACCOUNTANT, CLEANER))
                                  .select("employee_num", "role")})


def add_shifts(staff: DataFrame, requests: DataFrame) -> IntakeResult:
    """Append shifts for known employees; return every shift those employees now have.

    Identical shifts are kept, so an employee may show the same shift twice.
    """
    known = staff.select("employee_num", F.lit(True).alias("_known"))
    r = with_verdict(requests.join(known, "employee_num", "left"),
                     (F.col("_known").isNull(), "unknown employee"))
    cols = ["working_day", "start_hour", "start_minute", "length_hours"]
    new = r.where("accepted").select("employee_num", *cols)
    who = new.select("employee_num").distinct()
    old = (staff.join(who, "employee_num", "left_semi")
           .select("employee_num", F.explode("shifts").alias("s"))
           .select("employee_num", *[F.col(f"s.{c}").alias(c) for c in cols]))
    return IntakeResult(old.unionByName(new), {"shifts": new})


# Customers

def add_customers(guests: DataFrame, requests: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> IntakeResult:
    """Register customers with a phone, numbered after the existing customers."""
    r = with_verdict(requests)
    r = number_accepted(r, "request_id", max_of(guests, "customer_num"), "customer_num")
    outcome = r.select("request_id", "customer_num",
                       full_name("first_name", "middle_name", "last_name").alias("full_name"),
                       age_at("birth_date", ts(as_of)).alias("age"), "nationality", "phone")
    acc = r.where("accepted")
    scalar = [f.name for f in guests.schema.fields
              if f.name not in ("phones", "passports", "feedback") and f.name in acc.columns]
    new = acc.select(*scalar,
                     F.when(F.col("phone").isNotNull(), F.array("phone"))
                     .otherwise(F.array().cast("array<string>")).alias("phones"),
                     F.array().cast(guests.schema["passports"].dataType).alias("passports"),
                     F.array().cast(guests.schema["feedback"].dataType).alias("feedback"))
    return IntakeResult(outcome, {"guests": new})


def add_passports(guests: DataFrame, requests: DataFrame) -> IntakeResult:
    """Add passports; a request without a customer is rejected. Lists every passport the
    accepted requests' customers hold after the append."""
    r = with_verdict(requests, (F.col("customer_num").isNull(), "no customer"))
    new = r.where("accepted").select("customer_num", "passport_number", "expiration_date")
    who = new.select("customer_num").distinct()
    held = (model.passports(guests.join(who, "customer_num", "left_semi"))
            .select("customer_num", "passport_number", "expiration_date")
            .unionByName(new))
    names = guests.select("customer_num",
                          full_name("first_name", "middle_name", "last_name").alias("full_name"))
    return IntakeResult(held.join(names, "customer_num", "left"), {"passports": new})


def add_visas(guests: DataFrame, requests: DataFrame) -> IntakeResult:
    """Attach visas to passports; a visa whose passport_number is unknown is rejected."""
    asked = requests.select("passport_number").distinct()
    known = (model.passports(guests).select("passport_number").join(asked, "passport_number", "left_semi")
             .distinct().withColumn("_known", F.lit(True)))
    r = with_verdict(requests.join(known, "passport_number", "left"),
                     (F.col("_known").isNull(), "unknown passport"))
    acc = r.where("accepted").select("visa_number", "passport_number", "visa_class",
                                     "immigration_number", "arrival_date", "departure_date")
    return IntakeResult(acc, {"visas": acc})


# Bookings, rentals and bills

def add_reservations(reservations: DataFrame, branches: DataFrame,
                     requests: DataFrame) -> IntakeResult:
    """Record reservations with their rooms, numbered after existing ones; no availability
    check. A request with no room, or naming a room that does not exist, is rejected."""
    rooms = model.rooms(branches).select("branch_number", "room_number").distinct()
    unknown = (requests.select("request_id", F.explode("rooms").alias("rm"))
               .select("request_id", F.col("rm.branch_number").alias("branch_number"),
                       F.col("rm.room_number").alias("room_number"))
               .join(rooms, ["branch_number", "room_number"], "left_anti")
               .select("request_id").distinct().withColumn("_unknown", F.lit(True)))
    r = requests.join(unknown, "request_id", "left")
    r = with_verdict(r, (F.size("rooms") == 0, "no room"), (F.col("_unknown"), "unknown room"))
    r = number_accepted(r, "request_id", max_of(reservations, "reservation_number"),
                        "reservation_number")
    acc = r.where("accepted")
    held = (acc.select("request_id", "reservation_number", "check_in_date", "check_out_date",
                       "customer_num", F.explode(F.array_distinct("rooms")).alias("rm"))
            .select("request_id", "reservation_number", F.col("rm.branch_number").alias("branch_number"),
                    F.col("rm.room_number").alias("room_number"), "check_in_date",
                    "check_out_date", "customer_num"))
    header = acc.select(*reservations.columns)
    return IntakeResult(held, {"reservations": header,
                               "reserved_rooms": held.select("reservation_number", "branch_number",
                                                             "room_number")})


def _first_period(df: DataFrame) -> DataFrame:
    """Derive the first rental period and fee: M is 30 days at 6000.0000; D runs to the
    rental's end at 500.0000 per midnight crossed. Adds _type_ok."""
    kind = code("rental_type")
    ok = (kind == "M") | ((kind == "D") & F.col("end_time").isNotNull())
    end = F.when(kind == "M", F.col("start_time") + _thirty_days()).when(kind == "D", F.col("end_time"))
    fee = (F.when(kind == "M", F.lit(MONTHLY_FEE))
           .when(kind == "D", F.lit(DAILY_FEE) * day_boundaries("start_time", "end_time")))
    return (df.withColumn("_type_ok", ok)
            .withColumn("period_start", F.col("start_time"))
            .withColumn("period_end", F.when(ok, end))
            .withColumn("fee", F.when(ok, fee).cast("decimal(19,4)")))


def _with_manager(df: DataFrame, staff: DataFrame) -> DataFrame:
    return df.join(model.lowest_role_holder(staff, MANAGER, "manager_num"), "branch_number", "left")


def _period_rows(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New bills, Pending 'Rental Fee' lines (line 1, discount 0) and periods."""
    bills = df.select("billing_number", F.lit(RENTAL_FEE).alias("description"),
                      F.col("period_start").alias("created_time"), "manager_num",
                      "rental_number", "customer_num",
                      F.lit(None).cast("long").alias("transaction_number"))
    lines = _pending_line(df, RENTAL_FEE, F.col("fee"), F.col("period_start"))
    periods = df.select("rental_number", F.col("period_start").alias("start_time"),
                        F.col("period_end").alias("end_time"),
                        (F.col("period_category") if "period_category" in df.columns
                         else code("rental_type")).alias("period_category"),
                        "fee", "billing_number", F.lit(1).alias("line_number"))
    return bills, lines, periods


def open_rental_periods(rentals: DataFrame, bills: DataFrame, staff: DataFrame) -> IntakeResult:
    """For every rental: its first period, fee, bill number, billed customer (first guest)
    and manager (lowest-numbered Manager of the branch)."""
    r = _first_period(rentals.select("rental_number", "rental_type", "start_time", "end_time",
                                     "branch_number", F.get("guests", 0).alias("customer_num")))
    r = with_verdict(_with_manager(r, staff), (~F.col("_type_ok"), "bad type"))
    r = number_accepted(r, "rental_number", max_of(bills, "billing_number"), "billing_number")
    outcome = r.select("rental_number", "period_start", "period_end", "fee", "billing_number",
                       "customer_num", "manager_num", "accepted")
    b, l, p = _period_rows(r.where("accepted"))
    return IntakeResult(outcome, {"bills": b, "bill_lines": l, "periods": p})


def add_rentals(rentals: DataFrame, bills: DataFrame, staff: DataFrame,
                requests: DataFrame) -> IntakeResult:
    """Open rentals: rental and guest rows, then the first period, its bill and a Pending
    'Rental Fee' line. Unknown types and daily rentals without an end are rejected."""
    kind = code("rental_type")
    r = with_verdict(requests, (~F.coalesce(kind.isin("M", "D"), F.lit(False)), "bad type"),
                     ((kind == "D") & F.col("end_time").isNull(), "no end"))
    r = number_accepted_as(r, "request_id", {"rental_number": max_of(rentals, "rental_number"),
                                             "billing_number": max_of(bills, "billing_number")})
    r = _first_period(r.withColumn("customer_num", F.get("guests", 0)))
    r = _with_manager(r, staff)
    outcome = (r.where("accepted").select(
        "request_id", "rental_number",
        F.size(F.filter(F.array_distinct("guests"), lambda g: g.isNotNull())).alias("guest_count"),
        "period_start", "period_end", "fee", "billing_number", "customer_num", "manager_num"))
    acc = r.where("accepted")
    new_rentals = acc.select("rental_number", "rental_type", "deposit", "start_time", "end_time",
                             "branch_number", "room_number",
                             F.col("customer_num").alias("booker_num"), "reservation_number", "guests")
    guests = model.rental_guests(acc.select("rental_number", "guests"))
    b, l, p = _period_rows(acc)
    return IntakeResult(outcome, {"rentals": new_rentals, "rental_guests": guests,
                                  "bills": b, "bill_lines": l, "periods": p})


def renew_rental_periods(rentals: DataFrame, bills: DataFrame, staff: DataFrame,
                         requests: DataFrame) -> IntakeResult:
    """Renew monthly rentals by one 30-day period each: new bill for the booker under the
    branch's lowest-numbered manager, and a Pending 'Rental Fee' line."""
    rent = rentals.select(F.col("rental_number").alias("request_id"), "rental_number",
                          "branch_number", F.col("booker_num").alias("customer_num"))
    r = requests.join(rent, "request_id", "left")
    r = with_verdict(r, (F.col("rental_number").isNull(), "unknown rental"))
    r = number_accepted(r, "request_id", max_of(bills, "billing_number"), "billing_number")
    r = _with_manager(r, staff).select(
        "*", F.col("start").alias("period_start"),
        (F.col("start") + _thirty_days()).alias("period_end"),
        F.lit("M").alias("period_category"))
    outcome = r.select("request_id", "period_start", "period_end",
                       F.col("fee").cast("decimal(19,4)").alias("fee"), "billing_number",
                       "customer_num", "manager_num")
    b, l, p = _period_rows(r.where("accepted").withColumn("fee", F.col("fee").cast("decimal(19,4)")))
    return IntakeResult(outcome, {"bills": b, "bill_lines": l, "periods": p})


def add_bill_lines(bills: DataFrame, requests: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> IntakeResult:
    """Append lines to bills, numbered after the bill's highest line; line and record time
    are the run time plus the line's rank in microseconds, unique within a bill."""
    r = number_lines(requests, bills, [F.col("request_id")])
    stamped = r.withColumn("line_time", F.timestamp_add("MICROSECOND", F.col("line_rank"), ts(as_of)))
    outcome = stamped.select("request_id", "billing_number", "line_number", "line_name",
                             F.col("amount").cast("decimal(19,4)").alias("amount"), "status",
                             F.col("discount").cast("decimal(19,4)").alias("discount"), "line_time")
    lines = stamped.select("billing_number", "line_number", "line_name", "amount", "status",
                           "line_time", "discount", "employee_num",
                           F.col("line_time").alias("recorded_time"))
    return IntakeResult(outcome, {"bill_lines": lines})


def bill_utilities(history: DataFrame, requests: DataFrame, rentals: DataFrame,
                   bills: DataFrame, electricity_rate: float = 8.0,
                   water_rate: float = 22.0) -> IntakeResult:
    """Price new meter readings against each room's previous reading and bill the charge.

    The previous reading is the latest of the same room with an earlier
    recorded_time (ties: higher reading number), from history or the batch.
    A room's first reading is stored as a baseline and not billed. Charged
    readings go on the bill of the earliest-starting covering period of the
    room's rentals; with none the reading is rejected ('no bill').
    """
    room = ["branch_number", "room_number"]
    keep = ["reading_number", "recorded_time", "electricity_units", "water_units", "branch_number",
            "room_number"]

    def clean(df):
        return (model.readings(df)
                .where(F.col("electricity_units").isNotNull() & F.col("water_units").isNotNull())
                .select(*keep))

    new = clean(requests)
    old = clean(history.join(new.select(*room).distinct(), room, "left_semi"))
    previous = previous_readings(old.unionByName(new), new)
    rates = (F.lit(electricity_rate).cast("decimal(19,4)"), F.lit(water_rate).cast("decimal(19,4)"))
    priced = previous.withColumn(
        "charge", ((F.col("electricity_units") - F.col("prev_electricity")).cast("decimal(19,4)") * rates[0]
                   + (F.col("water_units") - F.col("prev_water")).cast("decimal(19,4)") * rates[1])
        .cast("decimal(38,4)"))
    charged = priced.where(F.col("previous_reading_number").isNotNull())
    bill = earliest_covering_bill(charged, "reading_number", model.periods(rentals), room,
                                  F.col("recorded_time"), narrow=True)
    out = priced.join(bill.select("reading_number", "billing_number"), "reading_number", "left")
    out = with_verdict(out, (F.col("previous_reading_number").isNotNull()
                             & F.col("billing_number").isNull(), "no bill"))
    out = number_lines(out, bills, [F.col("recorded_time"), F.col("reading_number")],
                       active=F.col("accepted") & F.col("charge").isNotNull())
    out = out.withColumn("line_name", F.when(F.col("line_number").isNotNull(), F.concat(
        F.lit("Utility Cost for Room "), room_label("branch_number", "room_number"))))
    outcome = out.select("reading_number", "previous_reading_number", "charge", "billing_number",
                         "line_number", "line_name", "accepted", "reason")
    lines = _pending_line(out.where(F.col("line_number").isNotNull()), F.col("line_name"),
                          F.col("charge"), F.col("recorded_time"), line_number=F.col("line_number"))
    costs = link_utility_readings(outcome)
    kept = (requests.dropDuplicates(["reading_number"])
            .join(outcome.where("accepted").select("reading_number"), "reading_number", "left_semi")
            .select(*requests.columns))
    return IntakeResult(outcome, {"meter_readings": kept, "bill_lines": lines,
                                  "utility_costs": costs})


def previous_readings(all_readings: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target reading, the room's latest reading with an earlier recorded_time
    (ties: higher reading_number), with its meters.

    Readings are first folded to one candidate per (room, time) - the highest
    reading number - and the previous candidate is then found over distinct
    times per room, so equal times never see each other. The lookup spreads a
    busy room over many tasks (``previous_in_order``) instead of one window.
    """
    room = ["branch_number", "room_number"]
    per_time = (all_readings.groupBy(*room, "recorded_time")
                .agg(F.max(F.struct("reading_number", "electricity_units", "water_units")).alias("top")))
    prev = (previous_in_order(per_time, room, "recorded_time", ["top"])
            .select(*room, "recorded_time", F.col("prev_top").alias("prev")))
    return targets.join(prev, [*room, "recorded_time"], "left").select(
        *targets.columns,
        F.col("prev.reading_number").alias("previous_reading_number"),
        F.col("prev.electricity_units").alias("prev_electricity"),
        F.col("prev.water_units").alias("prev_water"))


def link_utility_readings(outcome: DataFrame) -> DataFrame:
    """Pair each new utility cost (accepted, charged reading) with its reading; costs are
    numbered by reading_number from 1."""
    costs = outcome.where(F.col("accepted") & F.col("charge").isNotNull()).select("reading_number")
    return position_by(costs, "reading_number", "utility_cost_number").select(
        F.col("utility_cost_number").cast("long"), "reading_number")


# Room service

def _customer_rental_at(rentals: DataFrame, requests: DataFrame, at: str) -> DataFrame:
    """Per request, the lowest-numbered rental listing its customer whose dates cover the
    request's date (null end never covers).

    Stays become one row per customer and day before they meet the requests, so a customer with
    very many stays and requests costs their sum, not their product.
    """
    first, last = F.to_date("start_time"), F.to_date("end_time")
    stays = (rentals.where(first <= last)
             .select("rental_number", first.alias("first"), last.alias("last"), F.explode(F.array_distinct("guests")).alias("customer_num"))
             .join(requests.select("customer_num").distinct(), "customer_num", "left_semi"))
    days = (stays.select("customer_num", "rental_number", F.explode(F.sequence("first", "last")).alias("_day"))
            .groupBy("customer_num", "_day").agg(F.min("rental_number").alias("rental_number")))
    return (requests.select("request_id", "customer_num", F.to_date(at).alias("_day"))
            .join(days, ["customer_num", "_day"]).select("request_id", "rental_number"))


def add_requested_services(room_services: DataFrame, rentals: DataFrame, bills: DataFrame,
                           requests: DataFrame) -> IntakeResult:
    """Book guest-requested services: find the guest's rental and bill at the start time,
    write a one-hour service and a Pending charge line on that bill."""
    rental = _customer_rental_at(rentals, requests, "start_time")
    r = requests.join(rental, "request_id", "left")
    bill = earliest_covering_bill(r.where(F.col("rental_number").isNotNull()), "request_id",
                                  model.periods(rentals), ["rental_number"], F.col("start_time"),
                                  narrow=True)
    r = r.join(bill.select("request_id", "billing_number"), "request_id", "left")
    r = with_verdict(r, (F.col("billing_number").isNull(), "no bill"))
    r = number_accepted(r, "request_id", max_of(room_services, "service_number"), "service_number")
    r = number_lines(r, bills, [F.col("request_id")], active=F.col("accepted"))
    r = r.withColumn("end_time", F.when(F.col("accepted"), F.col("start_time") + _hour()))
    outcome = r.select("request_id", "service_number", "rental_number",
                       F.when(F.col("accepted"), F.col("billing_number")).alias("billing_number"),
                       "line_number", "end_time", "accepted", "reason")
    acc = r.where("accepted")
    services = acc.select("service_number", "service_type", "description", "start_time",
                          "end_time", "rental_number", "cleaner_num")
    lines = _pending_line(acc, F.col("line_name"), F.col("amount"), F.col("start_time"),
                          line_number=F.col("line_number"))
    requested = acc.select("service_number", "billing_number", "line_number", "customer_num",
                           F.col("start_time").alias("request_time"))
    return IntakeResult(outcome, {"room_services": services, "bill_lines": lines,
                                  "requested_services": requested})


def action_catalog(room_services: DataFrame) -> DataFrame:
    """Distinct (action_id, action_name) pairs over all action lists."""
    a = room_services.select(F.explode(F.concat("requested_actions", "routine_actions")).alias("a"))
    return a.select("a.action_id", "a.action_name").where(F.col("action_id").isNotNull()).distinct()


def add_requested_actions(room_services: DataFrame, requests: DataFrame) -> IntakeResult:
    """Record actions done in requested services; a missing action id is resolved by name
    (trimmed, case ignored, lowest id on ties); unresolved requests are rejected."""
    by_name = (action_catalog(room_services)
               .groupBy(norm_text("action_name").alias("_name"))
               .agg(F.min("action_id").alias("_by_name")))
    r = (requests.withColumn("_name", norm_text("action_name"))
         .join(by_name, "_name", "left")
         .withColumn("action_id", F.coalesce("action_id", "_by_name")))
    r = with_verdict(r, (F.col("action_id").isNull(), "unknown action"))
    outcome = r.select("request_id", "service_number", "billing_number", "line_number",
                       "action_id", "accepted")
    return IntakeResult(outcome, {"requested_actions": outcome.where("accepted").drop("accepted")})


def add_routine_actions(room_services: DataFrame, requests: DataFrame) -> IntakeResult:
    """Record actions done in routine services: unknown actions are rejected first, then
    services that are not routine or do not exist."""
    known = action_catalog(room_services).select("action_id").distinct().withColumn("_ka", F.lit(True))
    routine = (room_services.where(F.col("routine_created_time").isNotNull())
               .select("service_number", F.lit(True).alias("_rs")))
    r = requests.join(known, "action_id", "left").join(routine, "service_number", "left")
    r = with_verdict(r, (F.col("_ka").isNull(), "unknown action"),
                     (F.col("_rs").isNull(), "unknown service"))
    outcome = r.select("request_id", "service_number", "action_id", "accepted", "reason")
    return IntakeResult(outcome, {"routine_actions": outcome.where("accepted")
                                  .select("service_number", "action_id")})


def add_routine_services(room_services: DataFrame, rentals: DataFrame, requests: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> IntakeResult:
    """Schedule routine one-hour services for known rentals; they are not billed."""
    known = rentals.select("rental_number", F.lit(True).alias("_kr"))
    r = with_verdict(requests.join(known, "rental_number", "left"),
                     (F.col("_kr").isNull(), "unknown rental"))
    r = number_accepted(r, "request_id", max_of(room_services, "service_number"), "service_number")
    r = (r.withColumn("end_time", F.when(F.col("accepted"), F.col("start_time") + _hour()))
         .withColumn("routine_created_time", F.when(F.col("accepted"), ts(as_of))))
    outcome = r.select("request_id", "service_number", "end_time", "routine_created_time",
                       "rental_number", "accepted", "reason")
    services = r.where("accepted").select("service_number", "service_type", "description",
                                          "start_time", "end_time", "rental_number",
                                          "cleaner_num", "routine_created_time")
    return IntakeResult(outcome, {"room_services": services})


# Supply ledger

def withdraw_supplies(stock_entries: DataFrame, staff: DataFrame, requests: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> IntakeResult:
    """Record withdrawals at the first recorder's branch under its lowest-numbered
    accountant, with all their recorders. Stock is not checked."""
    branch = staff.select(F.col("employee_num").alias("_first"), "branch_number")
    acc = model.lowest_role_holder(staff, ACCOUNTANT, "accountant_num")
    r = (requests.drop("branch_number").withColumn("_first", F.get("recorders", 0))
         .join(branch, "_first", "left").join(acc, "branch_number", "left"))
    r = with_verdict(r, (F.col("accountant_num").isNull(), "no accountant"))
    r = number_accepted(r, "request_id", max_of(stock_entries, "entry_number"), "entry_number")
    recorders = F.filter(F.array_distinct("recorders"), lambda e: e.isNotNull())
    outcome = r.select("request_id", "entry_number", "branch_number", "accountant_num",
                       F.size(recorders).alias("recorder_count"), "accepted", "reason")
    a = r.where("accepted")
    entries = a.select("entry_number", "description", "quantity",
                       ts(as_of).alias("overseen_time"),
                       F.lit("W").alias("entry_type"), F.lit(None).cast("long").alias("supply_number"),
                       F.col("supply_number").alias("returning_supply_number"), "accountant_num",
                       "service_number", "branch_number")
    rec = a.select("entry_number", F.explode(recorders).alias("employee_num"))
    return IntakeResult(outcome, {"stock_entries": entries, "entry_recorders": rec})


def purchase_lines(stock_entries: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Purchase lines keyed by (purchasing_number, line_number) with the entry's supply;
    a line filed on several entries is read from the lowest-numbered one. ``wanted``
    (purchasing_number, line_number) narrows the ledger to those lines before copies are
    removed, so a small batch never deduplicates the whole ledger."""
    e = stock_entries.where(F.col("purchase").isNotNull())
    if wanted is not None:
        keys = wanted.select(F.col("purchasing_number").alias("_pn"), F.col("line_number").alias("_ln")).distinct()
        e = (e.join(keys, (F.col("purchase.purchasing_number") == F.col("_pn"))
                    & (F.col("purchase.line_number") == F.col("_ln")), "left_semi"))
    e = model.entries(e)
    return (e.select(F.col("purchase.purchasing_number").alias("purchasing_number"),
                     F.col("purchase.line_number").alias("line_number"),
                     F.struct(F.col("entry_number").alias("first_entry"),
                              F.coalesce("supply_number", "returning_supply_number").alias("supply_number"),
                              F.col("purchase.purchasing_type").alias("purchasing_type"),
                              F.col("purchase.requestor_num").alias("requestor_num"),
                              F.col("purchase.line_quantity").alias("line_quantity"),
                              F.col("purchase.employees").alias("employees"),
                              F.col("entry_number").alias("entry_number")).alias("p"))
            .groupBy("purchasing_number", "line_number").agg(F.min("p").alias("p")))


def receive_purchases(stock_entries: DataFrame, staff: DataFrame, requests: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> IntakeResult:
    """Turn received lines of resupply purchases into P ledger entries at the requester's
    branch, stamped with the run time, with every buyer as a recorder."""
    lines = purchase_lines(stock_entries, requests)
    where = staff.select(F.col("employee_num").alias("_req"), F.col("branch_number").alias("_branch"))
    r = (requests.join(lines, ["purchasing_number", "line_number"], "left")
         .withColumn("_req", F.col("p.requestor_num"))
         .join(where, "_req", "left"))
    r = with_verdict(r, (F.col("p").isNull(), "unknown line"),
                     (F.coalesce(code("p.purchasing_type"), F.lit("")) != "R", "not resupply"),
                     (F.col("_branch").isNull(), "unknown requestor"))
    r = number_accepted(r, "request_id", max_of(stock_entries, "entry_number"), "entry_number")
    buyers = F.filter(F.array_distinct("p.employees"), lambda e: e.isNotNull())
    outcome = r.select("request_id", "entry_number", F.col("_branch").alias("branch_number"),
                       F.col("p.supply_number").alias("supply_number"),
                       F.col("p.line_quantity").alias("quantity"),
                       F.size(buyers).alias("recorder_count"), "accepted", "reason")
    a = r.where("accepted")
    described = F.format_string("Purchase %d line %d received", "purchasing_number", "line_number")
    entries = a.select("entry_number", described.alias("description"), ts(as_of).alias("overseen_time"),
                       F.lit("P").alias("entry_type"),
                       F.col("p.supply_number").alias("supply_number"),
                       F.col("p.line_quantity").alias("quantity"), "accountant_num",
                       F.col("_branch").alias("branch_number"), "purchasing_number", "line_number")
    rec = a.select("entry_number", F.explode(buyers).alias("employee_num"))
    return IntakeResult(outcome.select(
        "request_id", "entry_number", "branch_number", "supply_number",
        F.col("quantity").cast("int"), F.col("recorder_count").cast("int"), "accepted", "reason"),
        {"stock_entries": entries, "entry_recorders": rec})


# Inspections and maintenance

def add_inspections(inspections: DataFrame, rentals: DataFrame, requests: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> IntakeResult:
    """Record inspections stamped with the run time, taking branch and room from the rental."""
    room = rentals.select("rental_number", "branch_number", "room_number", F.lit(True).alias("_kr"))
    r = requests.drop("branch_number", "room_number").join(room, "rental_number", "left")
    r = with_verdict(r, (F.col("rental_number").isNull() | F.col("employee_num").isNull()
                         | F.col("description").isNull(), "missing input"),
                     (F.col("_kr").isNull(), "unknown rental"))
    r = number_accepted(r, "request_id", max_of(inspections, "inspection_number"), "inspection_number")
    r = r.withColumn("inspection_time", F.when(F.col("accepted"), ts(as_of)))
    outcome = r.select("request_id", "inspection_number", "inspection_time", "branch_number",
                       "room_number", "accepted", "reason")
    rows = r.where("accepted").select("inspection_number", "inspection_time", "description",
                                      "employee_num", "rental_number", "branch_number", "room_number")
    return IntakeResult(outcome, {"inspections": rows})


def add_maintenance_tasks(inspections: DataFrame, requests: DataFrame) -> IntakeResult:
    """Open 'Not Started' tasks linked to all their room objects; the first is required."""
    r = with_verdict(requests, ((F.size("objects") == 0) | F.get("objects", 0).isNull(), "no object"))
    r = number_accepted(r, "request_id", max_of(model.tasks(inspections), "maintenance_number"),
                        "maintenance_number")
    objs = F.filter(F.array_distinct("objects"), lambda o: o.isNotNull())
    links = (r.where("accepted")
             .select("request_id", "maintenance_number", F.explode(objs).alias("object_number"),
                     F.lit("Not Started").alias("status")))
    tasks = r.where("accepted").select("maintenance_number", "description", "category",
                                       "requester_num", F.lit("Not Started").alias("status"))
    return IntakeResult(links, {"maintenance": tasks,
                                "maintenance_objects": links.select("maintenance_number", "object_number")})


def record_damages(inspections: DataFrame, rentals: DataFrame, bills: DataFrame,
                   requests: DataFrame) -> IntakeResult:
    """Record damages: a maintenance task for each, and a Pending fee line on the bill
    covering the approval time when a fee above zero is charged."""
    insp = inspections.select("inspection_number", "rental_number")
    r = requests.join(insp, "inspection_number", "left")
    charged = F.coalesce(F.col("fee") > 0, F.lit(False))
    bill = earliest_covering_bill(r.where(charged), "request_id", model.periods(rentals),
                                  ["rental_number"], F.col("approved_time"), narrow=True)
    r = r.join(bill.select("request_id", "billing_number"), "request_id", "left")
    r = with_verdict(r, (charged & F.col("billing_number").isNull(), "no bill"))
    r = number_accepted_as(r, "request_id", {
        "damage_number": max_of(model.damages(inspections), "damage_number"),
        "maintenance_number": max_of(model.tasks(inspections), "maintenance_number")})
    r = number_lines(r, bills, [F.col("request_id")], active=F.col("accepted") & charged)
    r = r.withColumn("line_name", F.when(F.col("line_number").isNotNull(), F.concat(
        F.lit("Property Damage Fee for "), F.col("category"), F.lit(" objId: "),
        F.col("object_number").cast("string"))))
    r = r.withColumn("billing_number", F.when(F.col("line_number").isNotNull(), F.col("billing_number")))
    outcome = r.select("request_id", "damage_number", "maintenance_number", "billing_number",
                       "line_number", "line_name", "accepted", "reason")
    a = r.where("accepted")
    damages = a.select("damage_number", "inspection_number", "description", "severity",
                       "object_number", "billing_number", "line_number", "manager_num",
                       "approved_time", "inspector_num", "maintenance_number")
    tasks = a.select("maintenance_number", F.col("task_description").alias("description"),
                     "category", "requester_num", F.lit("Not Started").alias("status"),
                     F.col("approved_time").alias("created_time"))
    lines = _pending_line(a.where(F.col("line_number").isNotNull()), F.col("line_name"),
                          F.col("fee"), F.col("approved_time"), line_number=F.col("line_number"))
    return IntakeResult(outcome, {"damages": damages, "maintenance": tasks, "bill_lines": lines})
