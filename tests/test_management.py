"""Management reports over a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from lodgeflow.plans import management


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour)


def ledger(spark, *entries):
    rows = [(n, branch, supply, None, quantity, time, kind) for n, branch, supply, quantity, time, kind in entries]
    return spark.createDataFrame(rows, "entry_number long, branch_number long, supply_number long, returning_supply_number long, quantity int, overseen_time timestamp_ntz, entry_type string")


def bills(spark, *rows):
    lines = "array<struct<line_number:int,amount:decimal(19,4),status:string>>"
    made = [(n, rental, paid, [(i, None if a is None else Decimal(a), s) for i, (a, s) in enumerate(own, 1)]) for n, rental, paid, own in rows]
    return spark.createDataFrame([(n, rental, 1, paid, own) for n, rental, paid, own in made], f"billing_number long, rental_number long, customer_num long, transaction_number long, lines {lines}")


def payments(spark, *rows):
    made = [(n, Decimal(amount), time, None if who is None else (who,)) for n, amount, time, who in rows]
    return spark.createDataFrame(made, "transaction_number long, amount decimal(19,4), paid_time timestamp_ntz, wage struct<employee_num:long>")


SUPPLIES = [(1, "Towel", "R", Decimal(5)), (2, "Soap", "N", Decimal(2))]


def supplies(spark):
    return spark.createDataFrame(SUPPLIES, "supply_number long, supply_name string, supply_type string, unit_price decimal(19,4)")


def test_stock_of_a_supply_sent_twice_counts_once(spark):
    entries = ledger(spark, (1, 1, 1, 30, at(1, 1), "P"), (2, 1, 1, 15, at(1, 9), "w "), (2, 1, 1, 15, at(1, 9), "w "), (3, 1, 1, 2, at(1, 24), "R"), (4, 2, 1, 5, at(1, 3), "P"), (5, 1, 2, 9, at(1, 3), "W"))
    low = management.supply_reorder(entries, supplies(spark), threshold=20).collect()
    assert [(r["branch_number"], r["supply_number"], r["on_hand"], r["shortfall"]) for r in low] == [(1, 1, 17, 3)]  # branch 2 never withdrew any
    weeks = {(r["week_start"].isoformat(), r["on_hand"], r["change"]) for r in management.weekly_stock_levels(entries).where("branch_number = 1 and supply_number = 1").collect()}
    assert weeks == {("2023-12-31", 30, 30), ("2024-01-07", 15, -15), ("2024-01-14", 15, 0), ("2024-01-21", 17, 2)}


def test_a_night_shift_covers_the_next_morning(spark):
    shifts = [("SU", 22, 30, 3), ("MO", 0, 0, 1)]  # Sunday 22:30 to Monday 01:30, and an hour within it
    staff = spark.createDataFrame([(1, ["Manager"], shifts), (1, [], [("MO", 1, 0, 1), ("XX", 1, 0, 1)])], "branch_number long, roles array<string>, shifts array<struct<working_day:string,start_hour:int,start_minute:int,length_hours:int>>")
    got = management.shift_coverage(spark.createDataFrame([(1,)], "branch_number long"), staff)
    assert got.count() == 168
    seen = {(r["weekday"], r["hour"]): (r["on_shift"], r["managers"], r["security"]) for r in got.where("on_shift > 0").collect()}
    assert seen == {("SU", 22): (1, 1, 0), ("SU", 23): (1, 1, 0), ("MO", 0): (1, 1, 0), ("MO", 1): (2, 1, 1)}


def test_a_fee_that_two_damages_name_is_billed_once(spark):
    damages = [(7, 1, (1, "Repairing ", "Not Started")), (7, 1, (2, "repairing", "Finished")), (None, None, (3, "Replacing Parts", "In Progress"))]
    inspections = spark.createDataFrame([(at(3, 5), damages)], "inspection_time timestamp_ntz, damages array<struct<billing_number:long,line_number:int,maintenance:struct<maintenance_number:long,category:string,status:string>>>")
    got = {r["category"]: (r["damages"], r["fees_billed"], r["open_tasks"]) for r in management.damage_costs(inspections, bills(spark, (7, 1, None, [("40", "Pending")]))).collect()}
    assert got == {"repairing": (2, Decimal(40), 1), "replacing parts": (1, Decimal(0), 1)}


def test_feedback_goes_to_the_branch_of_the_last_stay(spark):
    rentals = spark.createDataFrame([(1, 1, at(1, 1), [5]), (2, 2, at(3, 1), [5, 6])], "rental_number long, branch_number long, start_time timestamp_ntz, guests array<long>")
    said = [(5, [(at(2, 1), 4, "H"), (at(3, 2), None, "I")]), (6, [(at(2, 1), 1, "L")])]
    guests = spark.createDataFrame(said, "customer_num long, feedback array<struct<created_time:timestamp_ntz,satisfaction:int,status:string>>")
    branches = spark.createDataFrame([(1,), (2,), (3,)], "branch_number long")
    got = {r["branch_number"]: (r["feedback"], r["avg_satisfaction"], r["high_priority"], r["rentals"]) for r in management.branch_feedback(guests, rentals, branches).collect()}
    assert got == {1: (1, 4.0, 1, 1), 2: (1, None, 0, 1), 3: (0, None, 0, 0), None: (1, 1.0, 0, 0)}


def test_stays_that_touch_do_not_conflict(spark):
    day = lambda month, d: dt.date(2024, month, d)
    stays = [(1, day(1, 30), day(2, 3), [(1, 101), (1, 101)]), (2, day(2, 1), day(3, 1), [(1, 101)]), (3, day(2, 3), day(2, 3), [(1, 101)]), (4, day(3, 1), day(3, 2), [(1, 101)]), (5, day(2, 1), day(2, 2), [(1, 102)])]
    frame = spark.createDataFrame(stays, "reservation_number long, check_in_date date, check_out_date date, rooms array<struct<branch_number:long,room_number:int>>")
    assert [tuple(r) for r in management.booking_conflicts(frame).collect()] == [(1, 101, 1, 2, day(2, 1), 2)]


def test_money_of_a_branch_and_what_does_not_add_up(spark):
    rentals = spark.createDataFrame([(1, 1), (2, 2)], "rental_number long, branch_number long")
    staff = spark.createDataFrame([(9, 2)], "employee_num long, branch_number long")
    made = bills(spark, (1, 1, 10, [("60", "Paid"), (None, "Paid")]), (2, 2, 10, [("30", "Paid")]), (3, 2, 11, [("20", "Paid")]), (4, 2, 12, [("5", "Paid")]), (5, 2, None, [("99", "Pending")]))
    paid = payments(spark, (10, 90, at(5, 1), None), (11, 15, at(5, 2), None), (13, 7, at(5, 3), None), (14, 40, at(5, 4), 9))
    entries = ledger(spark, (1, 1, 1, 3, at(5, 9), "P"), (1, 1, 1, 3, at(5, 9), "P"), (2, 1, 1, 1, at(5, 9), "W"))
    profit = {r["branch_number"]: (r["income"], r["wages"], r["purchases"], r["net"]) for r in management.branch_profit(paid, made, rentals, staff, entries, supplies(spark)).collect()}
    assert profit == {1: (90, 0, 15, 75), 2: (15, 40, 0, -25)}  # the lower-numbered bill's branch gets the shared payment
    findings = {r["transaction_number"]: (r["bills"], r["difference"], r["finding"]) for r in management.payment_reconciliation(paid, made).collect()}
    assert findings == {11: (1, -5, "underpaid"), 12: (1, -5, "no payment"), 13: (0, 7, "no bill")}


def test_deposits_are_settled_against_pending_lines(spark):
    rows = [(1, 1, 101, 5, 100, [(at(1, 1),), (at(2, 1),)]), (2, 1, 102, 5, 50, [(at(1, 5),)]), (3, 1, 103, 5, 50, [(at(9, 1),)])]
    rentals = spark.createDataFrame(rows, "rental_number long, branch_number long, room_number int, booker_num long, deposit int, periods array<struct<end_time:timestamp_ntz>>")
    made = bills(spark, (1, 1, None, [("30", " pending"), ("9", "Paid")]), (2, 1, 4, [("90", "Pending")]))
    inspections = spark.createDataFrame([(1, [1, 2]), (1, [])], "rental_number long, damages array<int>")
    got = {r["rental_number"]: (r["move_out"], r["outstanding"], r["refund"], r["inspected"], r["damages"]) for r in management.move_out_settlement(rentals, made, inspections, at(6, 1)).collect()}
    assert got == {1: (at(2, 1), 120, -20, True, 2), 2: (at(1, 5), 0, 50, False, 0)}
