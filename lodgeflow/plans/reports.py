"""Standing reports over the operations tables.

Each report is one DataFrame plan. Aggregations run before joins wherever a
join key is skewed (one customer books 2% of stays, one supply is a tenth of
the ledger, flagship branches hold a quarter of it), and per-row list work
(shift averages, bill totals, action lists) runs inside the row with array
functions instead of an explode and a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import (age_at, code, day_boundaries, entry_supply, full_name,
                                 norm_text, room_label, sunday_week, ts)
from lodgeflow.plans.common import (DEFAULT_AS_OF, bill_total, distinct_ids, position)
from lodgeflow.sources import model


def employee_details(staff: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per employee: identity, age, branch, position, daily wage and average shift length.

    The average shift is the integer part of the mean shift length (sum div
    count), computed inside each staff row; null with no shifts.
    """
    lengths = F.filter(F.transform("shifts", lambda s: s["length_hours"]), lambda x: x.isNotNull())
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    avg_shift = F.when(F.size(lengths) > 0, (total - total % F.size(lengths)) / F.size(lengths))
    return staff.select(
        "employee_num", "citizen_id",
        full_name("first_name", "middle_name", "last_name").alias("full_name"),
        "gender",
        age_at("birth_date", ts(as_of)).alias("age"),
        "branch_number",
        position("roles").alias("position"),
        "daily_wage",
        avg_shift.cast("int").alias("avg_shift_hours"))


def employee_payroll(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Every wage payment with the paid employee's branch, name and daily wage."""
    wages = (payments.where(F.col("wage").isNotNull())
             .select(F.col("wage.employee_num").alias("employee_num"),
                     "transaction_number", "amount", "paid_time"))
    people = staff.select("employee_num", "branch_number",
                          full_name("first_name", "middle_name", "last_name").alias("full_name"),
                          "daily_wage")
    return wages.join(people, "employee_num").select(
        "employee_num", "branch_number", "full_name", "daily_wage",
        "transaction_number", "amount", "paid_time")


def _best_element(arr, first_desc: str, then_asc: str):
    """The element of a struct array with the greatest ``first_desc`` (nulls last),
    ties broken by the smallest ``then_asc``; null for an empty array."""
    def cmp(left, right):
        a, b = left[first_desc], right[first_desc]
        x, y = left[then_asc], right[then_asc]
        return (F.when(a.isNull() & b.isNotNull(), 1)
                .when(a.isNotNull() & b.isNull(), -1)
                .when(a > b, -1).when(a < b, 1)
                .when(x.isNull() & y.isNotNull(), 1)
                .when(x.isNotNull() & y.isNull(), -1)
                .when(x < y, -1).when(x > y, 1)
                .otherwise(0))
    return F.get(F.array_sort(arr, cmp), 0)


def customer_rental_summary(rentals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: first, last and ongoing rental with their branches.

    One grouped pass over guest rows; every pick is a ``min``/``max`` of a
    struct, so a customer with many stays is combined map-side rather than
    gathered into one window partition.
    """
    at = ts(as_of)
    per_rental = rentals.select(
        "rental_number", "branch_number", "start_time", "end_time",
        F.array_max(F.transform("periods", lambda p: p["end_time"])).alias("last_end"),
        F.explode(F.array_distinct("guests")).alias("customer_num")).where(
        F.col("customer_num").isNotNull())
    ongoing = (F.col("start_time") <= at) & (at <= F.col("end_time"))
    return per_rental.groupBy("customer_num").agg(
        F.min(F.struct("rental_number", "branch_number")).alias("first"),
        F.max(F.when(F.col("last_end").isNotNull(),
                     F.struct("last_end", (-F.col("rental_number")).alias("neg"),
                              "rental_number", "branch_number"))).alias("last"),
        F.min(F.when(ongoing, F.struct("rental_number", "branch_number"))).alias("ongoing"))


def customer_profile(guests: DataFrame, rentals: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: demographics, first/last/ongoing rental and branches, latest passport and visa."""
    summary = customer_rental_summary(rentals, as_of)
    passport = _best_element(F.col("passports"), "expiration_date", "passport_number")
    people = guests.select(
        "customer_num",
        full_name("first_name", "middle_name", "last_name").alias("full_name"),
        "gender", age_at("birth_date", ts(as_of)).alias("age"), "nationality",
        F.transform(F.array(passport), lambda p: p.withField(
            "visas", F.array(_best_element(p["visas"], "arrival_date", "visa_number"))))[0].alias("pp"))
    visa = F.get(F.col("pp.visas"), 0)
    return people.join(summary, "customer_num", "left").select(
        "customer_num", "full_name", "gender", "age", "nationality",
        F.col("first.rental_number").alias("first_rental_number"),
        F.col("first.branch_number").alias("first_rental_branch"),
        F.col("last.rental_number").alias("last_rental_number"),
        F.col("last.last_end").alias("last_rental_end"),
        F.col("last.branch_number").alias("last_rental_branch"),
        F.col("ongoing.rental_number").alias("ongoing_rental_number"),
        F.col("ongoing.branch_number").alias("ongoing_rental_branch"),
        F.col("pp.passport_number").alias("passport_number"),
        F.col("pp.expiration_date").alias("passport_expiration"),
        visa["visa_number"].alias("visa_number"),
        visa["arrival_date"].alias("visa_arrival"))


def _typed_entries(stock_entries: DataFrame, wanted: Column) -> DataFrame:
    """The wanted ledger entries with their supply and kind, each re-sent entry once."""
    return model.distinct_entries(
        stock_entries.select("entry_number", "branch_number", "quantity", "overseen_time", "service_number",
                             entry_supply().alias("supply"), code("entry_type").alias("kind")).where(wanted), "kind")


def _signed_sum(kind: str):
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0))


def supply_summary(stock_entries: DataFrame, supplies: DataFrame) -> DataFrame:
    """Per branch and supply: entry count, quantity moved, on-hand stock and supply attributes.

    One conditional aggregation replaces separate scans per entry type.
    """
    agg = (_typed_entries(stock_entries, F.col("supply").isNotNull())
           .groupBy("branch_number", F.col("supply").alias("supply_number"))
           .agg(F.count(F.lit(1)).alias("entries"),
                F.sum("quantity").alias("quantity_moved"),
                (_signed_sum("R") + _signed_sum("P") - _signed_sum("W")).alias("on_hand")))
    catalogue = supplies.select("supply_number", "supply_name", "supply_type", "unit_price",
                                "supply_category", "return_window_minutes")
    return agg.join(catalogue, "supply_number", "left").select(
        "branch_number", "supply_number", F.col("entries").cast("long"),
        F.col("quantity_moved").cast("long"), F.col("on_hand").cast("long"),
        "supply_name", "supply_type", F.col("unit_price").cast("decimal(19,4)"),
        "supply_category", "return_window_minutes")


def weekly_supply_usage(stock_entries: DataFrame) -> DataFrame:
    """Withdrawn quantity per branch, supply, year and Sunday-start week."""
    w = _typed_entries(stock_entries, (F.col("kind") == "W") & F.col("quantity").isNotNull() & F.col("supply").isNotNull())
    return (w.groupBy("branch_number", F.col("supply").alias("supply_number"),
                      F.year("overseen_time").alias("year"),
                      sunday_week("overseen_time").alias("week"))
            .agg(F.sum("quantity").cast("long").alias("withdrawn"),
                 F.count(F.lit(1)).alias("withdrawals")))


def occupied_rooms(rentals: DataFrame, at) -> DataFrame:
    """Distinct (branch_number, room_number) with a rental running at ``at``."""
    return (rentals.where((F.col("start_time") <= at) & (at <= F.col("end_time")))
            .select("branch_number", "room_number").distinct())


def reserved_rooms(reservations: DataFrame, start, end=None) -> DataFrame:
    """Distinct (header branch, listed room) of reservations whose stay, dates taken as
    midnight, overlaps [start, end] (or contains ``start`` when no end is given)."""
    end = start if end is None else end
    check_in = F.col("check_in_date").cast("timestamp_ntz")
    check_out = F.col("check_out_date").cast("timestamp_ntz")
    return (reservations.where((check_in <= end) & (check_out >= start))
            .select("branch_number", F.explode("rooms.room_number").alias("room_number"))
            .distinct())


def room_status(branches: DataFrame, rentals: DataFrame, reservations: DataFrame,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every room with branch details, label, and whether it is occupied and reserved at ``as_of``."""
    at = ts(as_of)
    busy = occupied_rooms(rentals, at).withColumn("_occ", F.lit(True))
    held = reserved_rooms(reservations, at).withColumn("_res", F.lit(True))
    return (model.rooms(branches)
            .join(busy, ["branch_number", "room_number"], "left")
            .join(held, ["branch_number", "room_number"], "left")
            .select("branch_number", "branch_name", "province", "room_number",
                    room_label("branch_number", "room_number").alias("room_label"),
                    "room_floor", "room_size",
                    F.when(F.col("_occ"), "Occupied").otherwise("Free").alias("occupancy"),
                    F.when(F.col("_res"), "Reserved").otherwise("Not Reserved").alias("reservation")))


def demographic_payments(guests: DataFrame, bills: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per nationality: customer counts by gender, average age, average and total bill amount.

    Bills are summed per customer before the join to guests, so the corporate
    account's many bills never meet the join as many rows.
    """
    per_customer = (bills.select("customer_num", bill_total("lines").alias("amount"))
                    .groupBy("customer_num")
                    .agg(F.sum("amount").alias("billed"), F.count("amount").alias("n_bills")))
    people = guests.select("customer_num", norm_text("nationality").alias("nationality"),
                           code("gender").alias("g"),
                           age_at("birth_date", ts(as_of)).alias("age"))
    joined = people.join(per_customer, "customer_num", "left")
    out = joined.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("g") == "M", 1)).alias("male_customers"),
        F.count(F.when(F.col("g") == "F", 1)).alias("female_customers"),
        F.avg("age").cast("double").alias("avg_age"),
        F.sum("billed").alias("total"),
        F.sum("n_bills").alias("n_bills"))
    return out.select(
        "nationality", "customers", "male_customers", "female_customers", "avg_age",
        F.when(F.col("n_bills") > 0, F.col("total").cast("double") / F.col("n_bills")).alias("avg_bill"),
        F.when(F.col("n_bills") > 0, F.col("total")).cast("decimal(29,4)").alias("total_billed"))


def bill_months(bills: DataFrame) -> DataFrame:
    """Amount billed to each bill per calendar month of line_time (discounts ignored)."""
    lines = model.bill_lines(bills).where(F.col("line_time").isNotNull())
    return (lines.groupBy("billing_number", "customer_num",
                          F.year("line_time").alias("year"), F.month("line_time").alias("month"))
            .agg(F.sum("amount").alias("amount")))


def monthly_by_customer(bills: DataFrame) -> DataFrame:
    """Bill-months folded per (customer, year, month): max, sum, count of amounts and row count.

    Rows of separate sets of bills can be put together: the reports below fold them further.
    """
    return (bill_months(bills)
            .groupBy("customer_num", "year", "month")
            .agg(F.max("amount").alias("max_amount"), F.sum("amount").alias("sum_amount"),
                 F.count("amount").alias("n_amount"), F.count(F.lit(1)).alias("n_rows")))


def _with_nationality(df: DataFrame, guests: DataFrame) -> DataFrame:
    nat = guests.select("customer_num", norm_text("nationality").alias("nationality"))
    return df.join(nat, "customer_num", "left")


def monthly_max_payment(bills: DataFrame, guests: DataFrame) -> DataFrame:
    """Highest amount billed to one bill within a calendar month, per year, month and nationality."""
    return max_by_nationality(monthly_by_customer(bills), guests)


def max_by_nationality(monthly: DataFrame, guests: DataFrame) -> DataFrame:
    m = _with_nationality(monthly, guests)
    return (m.groupBy("year", "month", "nationality")
            .agg(F.max("max_amount").cast("decimal(29,4)").alias("max_billed"),
                 F.sum("n_rows").cast("long").alias("bill_months")))


def monthly_avg_payment(bills: DataFrame, guests: DataFrame) -> DataFrame:
    """Average amount billed to one bill within a calendar month, per year, month and nationality."""
    return avg_by_nationality(monthly_by_customer(bills), guests)


def avg_by_nationality(monthly: DataFrame, guests: DataFrame) -> DataFrame:
    m = _with_nationality(monthly, guests)
    out = (m.groupBy("year", "month", "nationality")
           .agg(F.sum("sum_amount").alias("s"), F.sum("n_amount").alias("n"),
                F.sum("n_rows").cast("long").alias("bill_months")))
    return out.select("year", "month", "nationality",
                      F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n")).alias("avg_billed"),
                      "bill_months")


def monthly_rental_flow(rentals: DataFrame) -> DataFrame:
    """Rentals started, ended and their difference per calendar month, in one grouped pass."""
    events = rentals.select(F.explode(F.array(
        F.struct(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                 F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.when(F.col("end_time").isNotNull(),
               F.struct(F.year("end_time").alias("year"), F.month("end_time").alias("month"),
                        F.lit(0).alias("s"), F.lit(1).alias("e"))))).alias("ev"))
    out = (events.where(F.col("ev").isNotNull())
           .groupBy(F.col("ev.year").alias("year"), F.col("ev.month").alias("month"))
           .agg(F.sum("ev.s").cast("long").alias("started"), F.sum("ev.e").cast("long").alias("ended")))
    return out.withColumn("net", F.col("started") - F.col("ended"))


def room_service_log(room_services: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per room service: room label, category, type, action count and list, rental and times."""
    req = distinct_ids("requested_actions")
    rout = distinct_ids("routine_actions")
    svc = room_services.select(
        "service_number", "rental_number", "start_time", "end_time",
        F.when(F.size(req) > 0, "Requested Service")
         .when(F.size(rout) > 0, "Routine Service").otherwise("Undefined").alias("category"),
        F.when(code("service_type") == "R", "Resupply").otherwise("Cleaning").alias("service_type"),
        F.when(F.size(req) > 0, F.size(req)).when(F.size(rout) > 0, F.size(rout))
         .otherwise(0).cast("long").alias("action_count"),
        F.when(F.size(rout) > 0, F.array_join(F.transform(rout, lambda x: x.cast("string")), ";"))
         .when(F.size(req) > 0, F.array_join(F.transform(req, lambda x: x.cast("string")), ";"))
         .alias("action_ids"))
    rooms = rentals.select("rental_number",
                           room_label("branch_number", "room_number").alias("room_label"))
    return svc.join(rooms, "rental_number", "left").select(
        "service_number", "room_label", "category", "service_type", "action_count",
        "action_ids", "rental_number", "start_time", "end_time")


def branch_rental_stats(rentals: DataFrame) -> DataFrame:
    """Per branch: rentals, guest rows, distinct guests, and integer mean stay and party size
    over guest rows (a two-guest rental counts twice)."""
    guests = F.filter(F.array_distinct("guests"), lambda g: g.isNotNull())
    per_rental = rentals.select(
        "branch_number", "rental_number",
        F.size(guests).cast("long").alias("party"),
        day_boundaries("start_time", "end_time").cast("long").alias("days"))
    by_branch = per_rental.groupBy("branch_number").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum("party").alias("guest_rows"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("days") * F.col("party"))).alias("day_sum"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("party"))).alias("day_n"),
        F.sum(F.col("party") * F.col("party")).alias("party_sum"))
    distinct_guests = (rentals.select("branch_number", F.explode(guests).alias("g"))
                       .groupBy("branch_number").agg(F.countDistinct("g").alias("distinct_guests")))

    def int_mean(s, n):
        return F.when(F.col(n) > 0, (F.col(s) - F.col(s) % F.col(n)) / F.col(n)).cast("long")

    return by_branch.join(distinct_guests, "branch_number", "left").select(
        "branch_number", F.col("rentals").cast("long"), F.col("guest_rows").cast("long"),
        F.coalesce("distinct_guests", F.lit(0)).cast("long").alias("distinct_guests"),
        int_mean("day_sum", "day_n").alias("avg_days"),
        int_mean("party_sum", "guest_rows").alias("avg_party"))


def inspection_maintenance(inspections: DataFrame, rentals: DataFrame) -> DataFrame:
    """Each inspection beside each damage's maintenance task and the rental's own room."""
    d = inspections.select("inspection_number", "inspection_time", "rental_number",
                           F.explode_outer("damages").alias("d"))
    room = rentals.select("rental_number", F.col("branch_number").alias("rental_branch"),
                          F.col("room_number").alias("rental_room"))
    return d.join(room, "rental_number", "left").select(
        "inspection_number", "inspection_time", "rental_number", "rental_branch", "rental_room",
        F.col("d.damage_number").alias("damage_number"),
        F.col("d.maintenance.maintenance_number").alias("maintenance_number"),
        F.col("d.maintenance.status").alias("maintenance_status"),
        F.col("d.maintenance.category").alias("maintenance_category"),
        F.col("d.maintenance.created_time").alias("maintenance_created"))


def top_monthly_transactions(bills: DataFrame, payments: DataFrame, rentals: DataFrame,
                             guests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest bill payments per branch, year and month, with rank and customer.

    Unpaid bills form one null-month group per branch. The ``row_number() <= n``
    filter lets Spark cut each group to ``n`` rows before the shuffle, so even
    a flagship branch's unpaid group moves only ``n`` rows per task.
    """
    paid = payments.select("transaction_number", "amount", "paid_time")
    b = (bills.select("billing_number", "rental_number", "customer_num", "transaction_number")
         .join(rentals.select("rental_number", "branch_number"), "rental_number")
         .join(paid, "transaction_number", "left")
         .withColumn("year", F.year("paid_time")).withColumn("month", F.month("paid_time")))
    w = Window.partitionBy("branch_number", "year", "month").orderBy(
        F.col("amount").desc_nulls_last(), F.col("billing_number").asc())
    top = b.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    names = guests.select("customer_num",
                          full_name("first_name", "middle_name", "last_name").alias("customer_name"))
    return top.join(names, "customer_num", "left").select(
        "branch_number", "year", "month", F.col("rank").cast("int"), "billing_number",
        "transaction_number", F.col("amount").cast("decimal(19,4)"), "customer_num", "customer_name")


def rental_supply_usage(rentals: DataFrame, bills: DataFrame, stock_entries: DataFrame,
                        room_services: DataFrame) -> DataFrame:
    """Per rental and withdrawn supply: rental facts, party size, billed total and quantity.

    Each child table is reduced to one row per rental before any join, so no
    value is multiplied by periods, guests or supplies.
    """
    w = (_typed_entries(stock_entries, (F.col("kind") == "W") & F.col("supply").isNotNull()
                        & F.col("service_number").isNotNull())
         .select("service_number", "supply", "quantity"))
    svc = room_services.select("service_number", "rental_number")
    used = (w.join(svc, "service_number")
            .groupBy("rental_number", F.col("supply").alias("supply_number"))
            .agg(F.sum("quantity").cast("long").alias("withdrawn")))
    billed = (bills.select("rental_number", bill_total("lines").alias("amount"))
              .groupBy("rental_number").agg(F.sum("amount").alias("billed_total")))
    rent = rentals.select(
        "rental_number", "start_time", "deposit", "branch_number", "room_number",
        F.array_max(F.transform("periods", lambda p: p["start_time"])).alias("latest_period_start"),
        F.size(F.filter(F.array_distinct("guests"), lambda g: g.isNotNull())).alias("party_size"))
    return (used.join(rent, "rental_number")
            .join(billed, "rental_number", "left")
            .select("rental_number", "supply_number", "start_time", "latest_period_start",
                    "branch_number", "room_number", F.col("party_size").cast("int"),
                    F.coalesce("billed_total", F.lit(0)).cast("decimal(29,4)").alias("billed_total"),
                    "deposit", "withdrawn"))


def reservation_details(reservations: DataFrame, guests: DataFrame, staff: DataFrame) -> DataFrame:
    """Per reserved room: stay dates, proposed price and deposit, booker, customer and manager."""
    r = reservations.select(
        "reservation_number", "check_in_date", "check_out_date", "proposed_price",
        "proposed_deposit", "booking_contact", "customer_num", "manager_num",
        full_name("booking_first_name", "booking_middle_name", "booking_last_name").alias("booking_name"),
        F.explode(F.array_distinct("rooms")).alias("room"))
    cust = guests.select("customer_num",
                         full_name("first_name", "middle_name", "last_name").alias("customer_name"))
    mgr = staff.select(F.col("employee_num").alias("manager_num"),
                       full_name("first_name", "middle_name", "last_name").alias("manager_name"))
    return r.join(cust, "customer_num").join(mgr, "manager_num").select(
        "reservation_number", F.col("room.branch_number").alias("branch_number"),
        F.col("room.room_number").alias("room_number"), "check_in_date", "check_out_date",
        "proposed_price", "proposed_deposit", "booking_name", "booking_contact",
        "customer_num", "customer_name", "manager_num", "manager_name")


def branch_contacts(branches: DataFrame, staff: DataFrame) -> DataFrame:
    """Each branch with each of its managers and its lowest-sorting phone number."""
    b = (branches.select("branch_number", "branch_name", F.array_min("phones").alias("phone"))
         .where(F.col("phone").isNotNull()))
    m = model.managers(staff).select(
        "branch_number", F.col("employee_num").alias("manager_num"),
        full_name("first_name", "middle_name", "last_name").alias("manager_name"))
    return b.join(m, "branch_number").select("branch_number", "branch_name", "manager_num",
                                             "manager_name", "phone")


FEEDBACK_LABELS = {"I": "Ignored", "H": "High Priority", "L": "Low Priority", "R": "Reviewed"}


def feedback_status(guests: DataFrame) -> DataFrame:
    """Customer feedback with its status code decoded into a label."""
    c = code("status")
    label = F.lit("Unknown")
    for k, v in reversed(list(FEEDBACK_LABELS.items())):
        label = F.when(c == k, v).otherwise(label)
    return model.feedback(guests).select(
        "feedback_number", "customer_num", "employee_num", "description", "satisfaction",
        label.alias("status_label"), "created_time")


def _merged_nights(rentals: DataFrame) -> DataFrame:
    """Disjoint night ranges [first_night, end_night) per room and calendar month.

    A night belongs to the date it starts, so a period from the 1st 16:00 to the
    4th 11:00 holds the nights of the 1st, 2nd and 3rd. Each period is first cut
    at month boundaries; overlapping or touching pieces of a room-month (rooms
    may be double-booked) then merge, so no night counts twice. The merge is a
    window per (room, month), so even a room with very many bookings spreads
    over as many groups as it has months.
    """
    room = ["branch_number", "room_number"]
    one_month = F.expr("INTERVAL 1 MONTH")
    p = (model.periods(rentals)
         .select(*room, F.to_date("start_time").alias("ds"), F.to_date("end_time").alias("de"))
         .where(F.col("de") > F.col("ds"))
         .withColumn("month_start", F.explode(F.sequence(
             F.trunc("ds", "month"), F.trunc(F.date_sub("de", 1), "month"), one_month)))
         .select(*room, "month_start",
                 F.greatest("ds", "month_start").alias("cs"),
                 F.least("de", F.add_months("month_start", 1)).alias("ce")))
    w = Window.partitionBy(*room, "month_start").orderBy("cs", "ce")
    reach = F.max("ce").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = p.withColumn("_new", F.when(reach.isNull() | (F.col("cs") > reach), 1).otherwise(0))
    grouped = starts.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy(*room, "month_start", "_grp")
            .agg(F.min("cs").alias("first_night"), F.max("ce").alias("end_night"))
            .drop("_grp"))


def branch_occupancy(branches: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per branch and calendar month: rooms, available and occupied room-nights, and the rate.

    Occupied nights come from rental periods (each room-night counted once);
    available nights are the branch's rooms times the days of the month. One
    row per (branch, month) with an occupied night. Periods are cut at month
    boundaries and merged per room-month, so the work grows with periods and
    the months they span, not with nights.
    """
    nights = F.datediff("end_night", "first_night")
    occupied = (_merged_nights(rentals).groupBy("branch_number", "month_start")
                .agg(F.sum(nights).cast("long").alias("occupied_nights")))
    rooms = branches.select("branch_number", F.size("rooms").cast("long").alias("rooms"))
    days = F.dayofmonth(F.last_day("month_start")).cast("long")
    return (occupied.join(rooms, "branch_number", "left")
            .select("branch_number", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                    F.coalesce("rooms", F.lit(0)).cast("long").alias("rooms"),
                    (F.coalesce("rooms", F.lit(0)) * days).alias("available_nights"), "occupied_nights",
                    F.when(F.col("rooms") > 0, F.col("occupied_nights") / (F.col("rooms") * days))
                    .alias("occupancy")))


def overdue_bills(bills: DataFrame, rentals: DataFrame, guests: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Unpaid bills holding Pending lines older than ``days`` at ``as_of``, for collections.

    Per bill: its branch (from the rental), the billed customer and name, the
    number and total of its Pending lines, the oldest Pending line time and
    the midnights from it to ``as_of``. Lines are read inside each bill row.
    """
    cutoff = ts(as_of - dt.timedelta(days=days))
    pending = F.filter("lines", lambda l: (F.upper(F.trim(l["status"])) == "PENDING")
                       & l["line_time"].isNotNull())
    b = (bills.where(F.col("transaction_number").isNull())
         .select("billing_number", "rental_number", "customer_num", pending.alias("p"))
         .where(F.size("p") > 0)
         .withColumn("oldest", F.array_min(F.transform("p", lambda l: l["line_time"])))
         .where(F.col("oldest") <= cutoff))
    total = F.aggregate(F.transform("p", lambda l: F.coalesce(l["amount"], F.lit(0).cast("decimal(19,4)"))),
                        F.lit(0).cast("decimal(29,4)"), lambda acc, a: (acc + a).cast("decimal(29,4)"))
    names = guests.select("customer_num",
                          full_name("first_name", "middle_name", "last_name").alias("customer_name"))
    return (b.join(rentals.select("rental_number", "branch_number"), "rental_number", "left")
            .join(names, "customer_num", "left")
            .select("billing_number", "rental_number", "branch_number", "customer_num", "customer_name",
                    F.size("p").cast("long").alias("pending_lines"), total.alias("pending_amount"),
                    F.col("oldest").alias("oldest_pending"),
                    day_boundaries("oldest", ts(as_of)).cast("int").alias("days_overdue")))
