"""Management reports: money, stock, staffing and service quality per branch.

Each report sums its facts before joining them, so a busy branch, supply or customer
becomes a few partial rows per task. Facts of several tables meet in a union and one
grouping rather than in outer joins; a group without a branch stays a row of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import code, entry_supply, norm_text, ts
from lodgeflow.plans.common import ACCOUNTANT, CLEANER, DEFAULT_AS_OF, MANAGER, bill_total, sum_or_zero
from lodgeflow.sources import model

WEEKDAYS = ("MO", "TU", "WE", "TH", "FR", "SA", "SU")


def _counted_entries(stock_entries: DataFrame) -> DataFrame:
    """Ledger entries that move a known quantity of a known supply; re-sent ones still repeat."""
    known = F.col("supply_number").isNotNull() & F.col("quantity").isNotNull() & F.col("kind").isin("P", "R", "W")
    return stock_entries.select("entry_number", "branch_number", entry_supply().alias("supply_number"), "quantity",
                                "overseen_time", code("entry_type").alias("kind")).where(known)


def _stock_moves(stock_entries: DataFrame) -> DataFrame:
    """Each counted entry once, with `moved`: its quantity, negative for withdrawals."""
    moved = F.when(F.col("kind") == "W", -F.col("quantity")).otherwise(F.col("quantity"))
    return model.distinct_entries(_counted_entries(stock_entries), "kind").withColumn("moved", moved.cast("long"))


def supply_reorder(stock_entries: DataFrame, supplies: DataFrame, threshold: int = 20) -> DataFrame:
    """Returnable supplies of which a branch that withdraws them holds fewer than `threshold`, for purchasing."""
    stock = (_stock_moves(stock_entries).groupBy("branch_number", "supply_number")
             .agg(F.sum("moved").alias("on_hand"),
                  F.max(F.when(F.col("kind") == "W", F.col("overseen_time"))).alias("last_withdrawal"))
             .where(F.col("last_withdrawal").isNotNull() & (F.col("on_hand") < threshold)))
    returnable = supplies.where(code("supply_type") == "R").select("supply_number", "supply_name")
    return stock.join(returnable, "supply_number").select(
        "branch_number", "supply_number", "supply_name", "on_hand",
        (F.lit(threshold) - F.col("on_hand")).alias("shortfall"), "last_withdrawal")


def weekly_stock_levels(stock_entries: DataFrame) -> DataFrame:
    """Stock of each supply at each branch at the end of every week (Sunday to Saturday), and the week's change.

    Runs from the week of a pair's first entry to the ledger's last week. Only weeks with entries
    are summed and ordered; the quiet weeks after each are filled in from it.
    """
    day = F.to_date("overseen_time")
    week = F.date_sub(day, F.dayofweek(day) - 1)
    last_week = _counted_entries(stock_entries).agg(F.max(week)).scalar()
    weekly = _stock_moves(stock_entries).groupBy("branch_number", "supply_number", week.alias("week")).agg(F.sum("moved").alias("change"))
    pair = Window.partitionBy("branch_number", "supply_number").orderBy("week")
    until = F.coalesce(F.date_sub(F.lead("week").over(pair), 7), last_week)
    return (weekly.select("*", F.sum("change").over(pair).alias("on_hand"), until.alias("until"))
            .withColumn("week_start", F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS"))))
            .select("branch_number", "supply_number", "week_start", "on_hand",
                    F.when(F.col("week_start") == F.col("week"), F.col("change")).otherwise(F.lit(0)).alias("change")))


def _hours_on_shift(shift: Column) -> Column:
    """Hours of the week (0 is Monday's first) that a shift overlaps; none for an impossible shift."""
    day = F.array_position(F.array(*map(F.lit, WEEKDAYS)), code(shift["working_day"])) - 1
    first = day * 24 + shift["start_hour"]
    hours = F.least(shift["length_hours"] + F.when(shift["start_minute"] > 0, 1).otherwise(0), F.lit(168))
    possible = ((day >= 0) & shift["start_hour"].between(0, 23) & shift["start_minute"].between(0, 59)
                & (shift["length_hours"] > 0))
    return F.when(possible, F.transform(F.sequence(first, first + hours - 1), lambda h: (h % 168).cast("int"))).otherwise(
        F.array().cast("array<int>"))


def shift_coverage(branches: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff on shift by role for every branch, weekday and hour, to spot hours without a manager or cleaner.

    An employee's overlapping shifts are merged inside the row, so each counts once per hour.
    """
    holds = lambda role: F.coalesce(F.array_contains("roles", role), F.lit(False))
    roles = {"managers": holds(MANAGER), "accountants": holds(ACCOUNTANT), "cleaners": holds(CLEANER)}
    people = staff.select("branch_number", *[held.alias(name) for name, held in roles.items()],
                          F.explode(F.array_distinct(F.flatten(F.transform("shifts", _hours_on_shift)))).alias("slot"))
    none = ~(F.col("managers") | F.col("accountants") | F.col("cleaners"))
    present = people.groupBy("branch_number", "slot").agg(
        F.count(F.lit(1)).alias("on_shift"), *[F.count_if(F.col(name)).alias(name) for name in roles],
        F.count_if(none).alias("security"))
    grid = branches.select("branch_number", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAYS)), (F.col("slot") / 24).cast("int") + 1)
    return grid.join(present, ["branch_number", "slot"], "left").select(
        "branch_number", weekday.alias("weekday"), (F.col("slot") % 24).alias("hour"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("on_shift", *roles, "security")])


def damage_costs(inspections: DataFrame, bills: DataFrame) -> DataFrame:
    """Damages found, fees billed for them and tasks still open, per maintenance category and month of inspection.

    A bill line that several damages of a group name counts once.
    """
    task = F.col("d.maintenance")
    found = inspections.select("inspection_time", F.explode("damages").alias("d")).select(
        norm_text(task["category"]).alias("category"), F.year("inspection_time").alias("year"),
        F.month("inspection_time").alias("month"), "d.billing_number", "d.line_number",
        F.when(norm_text(task["status"]).isin("not started", "in progress"), task["maintenance_number"]).alias("open_task"))
    group = ["category", "year", "month"]
    line = ["billing_number", "line_number"]
    fees = (found.select(*group, *line).dropna(subset=line).distinct()
            .join(model.bill_lines(bills).select(*line, "amount"), line)
            .groupBy(*group).agg(F.sum("amount").alias("fee")))
    facts = (found.select(*group, F.lit(1).alias("damage"), "open_task")
             .unionByName(fees.withColumn("damage", F.lit(0)), allowMissingColumns=True))
    return facts.groupBy(*group).agg(
        F.sum("damage").alias("damages"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(29,4)").alias("fees_billed"),
        F.count_distinct("open_task").alias("open_tasks"))


def _last_branch(rentals: DataFrame, feedback: DataFrame) -> DataFrame:
    """`feedback` with the branch of the latest rental its customer had started by then.

    Rentals and feedback are put in order within a customer's months, and only each month's last rental is
    carried on to later months, so a customer with very many rentals spreads over many groups.
    """
    stay = F.struct("at", (-F.col("rental_number")).alias("order"), "branch_number")
    stays = (rentals.select("rental_number", "branch_number", F.col("start_time").alias("at"),
                            F.explode(F.array_distinct("guests")).alias("customer_num"))
             .select("customer_num", "at", stay.alias("stay")))
    events = (feedback.withColumn("is_feedback", F.lit(True))
              .unionByName(stays.withColumn("is_feedback", F.lit(False)), allowMissingColumns=True)
              .withColumn("in_month", F.trunc("at", "month")))
    month = Window.partitionBy("customer_num", "in_month").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("customer_num").orderBy("in_month").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy("customer_num", "in_month").agg(F.max("stay").alias("stay"))
              .select("customer_num", "in_month", F.max("stay").over(earlier).alias("before")))
    return (events.withColumn("latest", F.max("stay").over(month)).where("is_feedback")
            .join(before, ["customer_num", "in_month"], "left")
            .withColumn("branch_number", F.coalesce("latest", "before")["branch_number"])
            .select(*feedback.columns, "branch_number"))


def branch_feedback(guests: DataFrame, rentals: DataFrame, branches: DataFrame) -> DataFrame:
    """Guest feedback credited to the branch of the guest's last stay: amount, satisfaction and urgency.

    Every branch has a row; feedback from before any stay has a row without a branch.
    """
    given = model.feedback(guests).select("customer_num", F.col("created_time").alias("at"), "satisfaction",
                                          (code("status") == "H").alias("high"))
    credited = _last_branch(rentals, given).groupBy("branch_number").agg(
        F.count(F.lit(1)).alias("feedback"), F.sum("satisfaction").alias("total"),
        F.count("satisfaction").alias("rated"), F.count_if("high").alias("high_priority"))
    stays = rentals.groupBy("branch_number").agg(F.count(F.lit(1)).alias("rentals"))
    facts = (credited.unionByName(stays, allowMissingColumns=True)
             .unionByName(branches.select("branch_number", F.lit(True).alias("listed")), allowMissingColumns=True))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return (facts.groupBy("branch_number")
            .agg(*map(total, ("feedback", "rated", "high_priority", "rentals")), F.sum("total").alias("total"),
                 F.max("listed").alias("listed"))
            .where(F.col("listed") | (F.col("feedback") > 0))
            .select("branch_number", "feedback",
                    F.when(F.col("rated") > 0, F.col("total") / F.col("rated")).alias("avg_satisfaction"),
                    "high_priority", "rentals",
                    F.when(F.col("rentals") > 0, F.col("feedback") / F.col("rentals")).alias("feedback_per_rental")))


def booking_conflicts(reservations: DataFrame) -> DataFrame:
    """Pairs of reservations that hold the same room for the same night, with the first such night and their number.

    Stays meet by room and month; a pair counts in the month of its first shared night only.
    """
    room = ["branch_number", "room_number"]
    held = (reservations.where(F.col("check_out_date") > F.col("check_in_date"))
            .select("reservation_number", "check_in_date", "check_out_date", F.explode(F.array_distinct("rooms")).alias("r"))
            .select("reservation_number", "r.branch_number", "r.room_number", "check_in_date", "check_out_date")
            .dropna(subset=room)
            .withColumn("in_month", F.explode(F.sequence(
                F.trunc("check_in_date", "month"), F.trunc(F.date_sub("check_out_date", 1), "month"),
                F.expr("INTERVAL 1 MONTH")))))
    other = held.select(*room, "in_month", F.col("reservation_number").alias("other_reservation"),
                        F.col("check_in_date").alias("other_in"), F.col("check_out_date").alias("other_out"))
    first = F.greatest("check_in_date", "other_in")
    end = F.least("check_out_date", "other_out")
    return (held.join(other, [*room, "in_month"])
            .where((F.col("reservation_number") < F.col("other_reservation")) & (first < end)
                   & (F.trunc(first, "month") == F.col("in_month")))
            .select(*room, "reservation_number", "other_reservation", first.alias("first_night"),
                    F.datediff(end, first).alias("nights")))


def branch_profit(payments: DataFrame, bills: DataFrame, rentals: DataFrame, staff: DataFrame,
                  stock_entries: DataFrame, supplies: DataFrame) -> DataFrame:
    """Income from bills, wages, supply purchases and the net result, per branch and month.

    A payment that several bills name counts for the lowest-numbered one. Money whose branch is
    not known stays in a row without a branch.
    """
    month = lambda t: (F.year(t).alias("year"), F.month(t).alias("month"))
    wages = (payments.where(F.col("wage").isNotNull())
             .groupBy(F.col("wage.employee_num").alias("employee_num"), *month("paid_time")).agg(F.sum("amount").alias("wages"))
             .join(staff.select("employee_num", "branch_number"), "employee_num", "left"))
    paid_bill = (bills.where(F.col("transaction_number").isNotNull()).groupBy("transaction_number")
                 .agg(F.min(F.struct("billing_number", "rental_number"))["rental_number"].alias("rental_number")))
    income = (payments.where(F.col("wage").isNull()).select("transaction_number", "amount", *month("paid_time"))
              .join(paid_bill, "transaction_number")
              .join(rentals.select("rental_number", "branch_number"), "rental_number", "left")
              .withColumnRenamed("amount", "income"))
    bought = (_stock_moves(stock_entries.where(code("entry_type") == "P"))
              .groupBy("branch_number", "supply_number", *month("overseen_time")).agg(F.sum("moved").alias("quantity"))
              .join(supplies.select("supply_number", "unit_price"), "supply_number")
              .withColumn("purchases", F.col("quantity") * F.col("unit_price")))
    key = ["branch_number", "year", "month"]
    facts = (income.select(*key, "income").unionByName(wages.select(*key, "wages"), allowMissingColumns=True)
             .unionByName(bought.select(*key, "purchases"), allowMissingColumns=True))
    money = lambda c: c.cast("decimal(38,4)")
    return (facts.groupBy(*key)
            .agg(*[money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("income", "wages", "purchases")])
            .withColumn("net", money(F.col("income") - F.col("wages") - F.col("purchases"))))


def payment_reconciliation(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Transactions whose payment and bills do not add up, with what is wrong.

    Unpaid bills and wages are left out, unless a bill names the wage payment.
    """
    due = (bills.where(F.col("transaction_number").isNotNull())
           .select("transaction_number", bill_total().alias("total"))
           .groupBy("transaction_number").agg(F.count(F.lit(1)).alias("bills"), F.sum("total").alias("billed")))
    paid = payments.select("transaction_number", F.col("amount").alias("paid"), F.col("wage").isNotNull().alias("is_wage"))
    both = (due.join(paid, "transaction_number", "full")
            .withColumn("billed", F.coalesce("billed", F.lit(0)).cast("decimal(29,4)")))
    finding = (F.when(F.col("paid").isNull(), "no payment").when(F.col("bills").isNull(), "no bill")
               .when(F.col("paid") < F.col("billed"), "underpaid").when(F.col("paid") > F.col("billed"), "overpaid"))
    return (both.withColumn("finding", finding)
            .where(F.col("finding").isNotNull() & (F.col("bills").isNotNull() | ~F.col("is_wage")))
            .select("transaction_number", F.coalesce("bills", F.lit(0)).cast("long").alias("bills"), "billed", "paid",
                    (F.coalesce("paid", F.lit(0)) - F.col("billed")).cast("decimal(30,4)").alias("difference"), "finding"))


def move_out_settlement(rentals: DataFrame, bills: DataFrame, inspections: DataFrame,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every rental whose last period ended by `as_of`: deposit against pending charges, inspection and damages."""
    ended = (rentals.withColumn("move_out", F.array_max(F.col("periods.end_time")))
             .where(F.col("move_out") <= ts(as_of))
             .select("rental_number", "branch_number", "room_number", "booker_num", "move_out", "deposit"))
    pending = F.filter("lines", lambda l: code(l["status"]) == "PENDING")
    owed = (bills.where(F.size(pending) > 0)
            .select("rental_number", sum_or_zero(F.transform(pending, lambda l: l["amount"])).alias("owed"))
            .groupBy("rental_number").agg(F.sum("owed").alias("owed")))
    seen = inspections.groupBy("rental_number").agg(F.sum(F.size("damages")).alias("damages"))
    outstanding = F.coalesce("owed", F.lit(0)).cast("decimal(29,4)")
    return (ended.join(owed, "rental_number", "left").join(seen, "rental_number", "left")
            .select("rental_number", "branch_number", "room_number", "booker_num", "move_out", "deposit",
                    outstanding.alias("outstanding"), (F.col("deposit") - outstanding).cast("decimal(30,4)").alias("refund"),
                    F.col("damages").isNotNull().alias("inspected"),
                    F.coalesce("damages", F.lit(0)).cast("long").alias("damages")))
