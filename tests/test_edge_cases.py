"""Jobs on small hand-made tables with literal expected values.

The rows are made up for these tests; they use the stored tables' schemas, with
every field not given left null.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import audits, cleanup, intake, lookups, reports
from lodgeflow.sources.csv_dump import read_csv_dump, scalar_schema


@pytest.fixture(scope="module")
def mk(spark, small_dir):
    schemas = {}

    def make(table, rows):
        if table not in schemas:
            schemas[table] = spark.read.parquet(f"{small_dir}/{table}.parquet").schema
        return spark.createDataFrame(rows, schemas[table])
    return make


def T(d, h=0, m=0):
    return dt.datetime(2024, 1, 1, h, m) + dt.timedelta(days=d)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_shift_average_truncates_and_roles_order(mk):
    staff = mk("staff", [
        {"employee_num": 1, "first_name": "A", "last_name": "B", "roles": ["Cleaning Personnel", "Accountant"],
         "shifts": [{"length_hours": 7}, {"length_hours": 8}], "birth_date": dt.date(1990, 1, 1)},
        {"employee_num": 2, "first_name": "C", "last_name": "D", "roles": [], "shifts": [],
         "birth_date": dt.date(1990, 1, 1)}])
    got = rows_of(reports.employee_details(staff), "employee_num", "position", "avg_shift_hours")
    assert got == [(1, "Accountant", 7), (2, "Security", None)]


def test_ongoing_rental_is_any_of_the_customers(mk):
    rentals = mk("rentals", [
        {"rental_number": 1, "start_time": T(0), "end_time": T(10), "branch_number": 1, "guests": [5],
         "periods": [{"start_time": T(0), "end_time": T(10)}]},
        {"rental_number": 2, "start_time": T(20), "end_time": T(400), "branch_number": 2, "guests": [5, None],
         "periods": [{"start_time": T(20), "end_time": T(50)}]}])
    guests = mk("guests", [{"customer_num": 5, "first_name": "A", "last_name": "B", "passports": [
        {"passport_number": "P1", "expiration_date": dt.date(2030, 1, 1), "visas": []},
        {"passport_number": "P0", "expiration_date": dt.date(2030, 1, 1),
         "visas": [{"visa_number": "V2", "arrival_date": dt.date(2024, 1, 1)},
                   {"visa_number": "V1", "arrival_date": dt.date(2024, 1, 1)}]}]}])
    r = reports.customer_profile(guests, rentals, as_of=T(100)).first()
    assert (r.first_rental_number, r.ongoing_rental_number, r.ongoing_rental_branch) == (1, 2, 2)
    assert (r.last_rental_number, r.last_rental_end) == (2, T(50))
    assert (r.passport_number, r.visa_number) == ("P0", "V1")


def _entries(mk, rows):
    base = {"recorders": [], "accountant_num": 1, "overseen_time": T(0)}
    return mk("stock_entries", [{**base, "entry_number": i + 1, **r} for i, r in enumerate(rows)])


def test_stock_is_per_branch_and_missing_terms_are_zero(mk):
    e = _entries(mk, [dict(branch_number=1, supply_number=7, entry_type="P", quantity=10),
                      dict(branch_number=1, supply_number=7, entry_type=" r", quantity=2),
                      dict(branch_number=1, supply_number=7, entry_type="W", quantity=3),
                      dict(branch_number=2, supply_number=7, entry_type="P", quantity=5)])
    e = e.unionByName(e.where("entry_number = 1"))
    supplies = mk("supplies", [{"supply_number": 7, "supply_name": "x"}])
    got = rows_of(reports.supply_summary(e, supplies), "branch_number", "entries", "on_hand")
    assert got == [(1, 3, 9), (2, 1, 5)]


def test_weekly_usage_groups_by_week(mk):
    e = _entries(mk, [dict(branch_number=1, supply_number=7, entry_type="W", quantity=2,
                           overseen_time=dt.datetime(2019, 4, 7, 9)),
                      dict(branch_number=1, supply_number=7, entry_type="W", quantity=3,
                           overseen_time=dt.datetime(2019, 4, 13, 18))])
    assert rows_of(reports.weekly_supply_usage(e), "year", "week", "withdrawn", "withdrawals") == [(2019, 15, 5, 2)]


def test_returns_without_purchases_keep_their_quantity(mk):
    e = _entries(mk, [dict(branch_number=1, returning_supply_number=7, entry_type="R", quantity=5),
                      dict(branch_number=1, returning_supply_number=7, entry_type="W", quantity=2),
                      dict(branch_number=1, supply_number=7, entry_type="P", quantity=100)])
    supplies = mk("supplies", [{"supply_number": 7, "supply_type": "R"}, {"supply_number": 8, "supply_type": "N"}])
    branches = mk("branches", [{"branch_number": 1, "phones": [], "rooms": []},
                               {"branch_number": 2, "phones": [], "rooms": []}])
    got = rows_of(lookups.returnable_on_hand(e, supplies, branches), "branch_number", "supply_number", "on_hand")
    assert got == [(1, 7, 3), (2, 7, 0)]


def _line(n, amount, **kw):
    return dict(line_number=n, amount=Decimal(amount), **kw)


def test_no_fan_out_in_supply_usage_and_bill_payments(mk):
    rentals = mk("rentals", [{"rental_number": 1, "start_time": T(0), "guests": [5, 6], "deposit": 9,
                              "periods": [{"start_time": T(0)}, {"start_time": T(30)}, {"start_time": T(60)}]}])
    bills = mk("bills", [{"billing_number": 1, "rental_number": 1, "customer_num": 5, "transaction_number": 77,
                          "lines": [_line(1, "60"), _line(2, "40", discount=Decimal("5"))]}])
    payments = mk("payments", [{"transaction_number": 77, "amount": Decimal("100")}])
    services = mk("room_services", [{"service_number": 3, "rental_number": 1, "requested_actions": [],
                                     "routine_actions": []}])
    e = _entries(mk, [dict(branch_number=1, supply_number=7, entry_type="W", quantity=4, service_number=3)])
    u = reports.rental_supply_usage(rentals, bills, e, services).first()
    assert (u.billed_total, u.withdrawn, u.party_size, u.latest_period_start) == (Decimal("100"), 4, 2, T(60))
    p = lookups.bill_payments(bills, payments).first()
    assert (p.billed, p.discount, p.transacted) == (Decimal("100"), Decimal("5"), Decimal("100"))


def _rooms(mk):
    return mk("branches", [{"branch_number": 1, "branch_name": "b", "phones": ["2", "10"], "rooms": [
        {"room_number": 101, "room_size": "STD", "room_floor": 1},
        {"room_number": 102, "room_size": "SUP", "room_floor": 1}]}])


def test_touching_rental_blocks_and_checkout_day_is_free(mk):
    at = dt.datetime(2024, 3, 1, 9, 0)
    rentals = mk("rentals", [{"rental_number": 1, "branch_number": 1, "room_number": 101, "guests": [],
                              "periods": [], "start_time": T(0), "end_time": at}])
    res = mk("reservations", [{"reservation_number": 1, "branch_number": 1, "check_in_date": dt.date(2024, 2, 20),
                               "check_out_date": dt.date(2024, 3, 1), "rooms": [{"branch_number": 1, "room_number": 102}]}])
    free = lookups.free_rooms(_rooms(mk), rentals, res, window_start=at, window_end=at + dt.timedelta(days=3))
    assert rows_of(free, "room_number") == [(102,)]
    status = rows_of(reports.room_status(_rooms(mk), rentals, res, as_of=at), "room_number", "occupancy", "reservation")
    assert status == [(101, "Occupied", "Not Reserved"), (102, "Free", "Not Reserved")]
    with pytest.raises(ValueError):
        lookups.free_rooms(_rooms(mk), rentals, res, window_start=at, window_end=at - dt.timedelta(days=1))


def test_first_period_fees(mk, spark):
    rentals = mk("rentals", [
        {"rental_number": 1, "rental_type": "D", "start_time": dt.datetime(2024, 1, 1, 16), "branch_number": 1,
         "end_time": dt.datetime(2024, 1, 4, 11), "guests": [5], "periods": []},
        {"rental_number": 2, "rental_type": " m", "start_time": dt.datetime(2024, 1, 1, 16), "branch_number": 9,
         "guests": [6], "periods": []},
        {"rental_number": 3, "rental_type": "D", "start_time": dt.datetime(2024, 1, 1, 16), "branch_number": 1,
         "guests": [7], "periods": []}])
    staff = mk("staff", [{"employee_num": 40, "branch_number": 1, "roles": ["Manager"]},
                         {"employee_num": 30, "branch_number": 1, "roles": ["Manager"]}])
    bills = mk("bills", [{"billing_number": 500, "lines": []}])
    out = intake.open_rental_periods(rentals, bills, staff).outcome
    got = rows_of(out, "rental_number", "period_end", "fee", "billing_number", "manager_num", "accepted")
    assert got == [(1, dt.datetime(2024, 1, 4, 11), Decimal("1500.0000"), 501, 30, True),
                   (2, dt.datetime(2024, 1, 31, 16), Decimal("6000.0000"), 502, None, True),
                   (3, None, None, None, 30, False)]


def test_utility_charge_and_baseline(mk):
    def reading(n, t, e, w):
        return {"reading_number": n, "recorded_time": t, "electricity_units": e, "water_units": w,
                "branch_number": 1, "room_number": 101, "received_time": t}
    history = mk("meter_readings", [reading(1, T(1), 50, 40)])
    batch = mk("meter_readings", [reading(2, T(5), 65, 59), reading(2, T(5), 65, 59), reading(3, T(3), 60, 45)])
    other = mk("meter_readings", [{**reading(9, T(2), 1, 1), "room_number": 102}])
    rentals = mk("rentals", [{"rental_number": 1, "branch_number": 1, "room_number": 101, "guests": [],
                              "periods": [{"start_time": T(0), "end_time": T(30), "billing_number": 70}]}])
    bills = mk("bills", [{"billing_number": 70, "lines": [_line(1, "1")]}])
    out = intake.bill_utilities(history, batch.unionByName(other), rentals, bills, 7.0, 1.0).outcome
    got = rows_of(out, "reading_number", "previous_reading_number", "charge", "line_number", "accepted")
    assert got == [(2, 3, Decimal("49.0000"), 3, True), (3, 1, Decimal("75.0000"), 2, True),
                   (9, None, None, None, True)]
    only = intake.bill_utilities(history, mk("meter_readings", [reading(2, T(5), 65, 59)]), rentals, bills,
                                 7.0, 1.0).outcome.first()
    assert only.charge == Decimal("124.0000") and only.line_name == "Utility Cost for Room 1101"


def test_damages_with_and_without_fee(mk):
    inspections = mk("inspections", [{"inspection_number": 1, "rental_number": 1, "damages": [
        {"damage_number": 4, "maintenance": {"maintenance_number": 8}}]}])
    rentals = mk("rentals", [{"rental_number": 1, "guests": [], "periods": [
        {"start_time": T(0), "end_time": T(30), "billing_number": 70}]}])
    bills = mk("bills", [{"billing_number": 70, "lines": [_line(1, "1")]}])
    req = inspections.sparkSession.createDataFrame(
        [(10, 1, "Repairing", 55, T(3), Decimal("300")), (11, 1, "Repairing", 56, T(3), Decimal("0")),
         (12, 1, "Repairing", 57, T(3), None), (13, 1, "Repairing", 58, T(90), Decimal("5"))],
        "request_id long, inspection_number long, category string, object_number long, "
        "approved_time timestamp_ntz, fee decimal(19,4)")
    for c in ["description", "severity", "task_description"]:
        req = req.withColumn(c, F.lit(None).cast("string"))
    for c in ["manager_num", "inspector_num", "requester_num"]:
        req = req.withColumn(c, F.lit(None).cast("long"))
    res = intake.record_damages(inspections, rentals, bills, req)
    got = rows_of(res.outcome, "request_id", "damage_number", "maintenance_number", "line_number", "reason")
    assert got == [(10, 5, 9, 2, None), (11, 6, 10, None, None), (12, 7, 11, None, None),
                   (13, None, None, None, "no bill")]
    assert res.outcome.where("request_id = 10").first().line_name == "Property Damage Fee for Repairing objId: 55"
    assert res.new_rows["bill_lines"].count() == 1 and res.new_rows["maintenance"].count() == 3


def test_transaction_times_read_old_values(mk):
    payments = mk("payments", [{"transaction_number": 1, "paid_time": T(0, 8), "created_time": T(0, 7),
                                "amount": Decimal("1")},
                               {"transaction_number": 2, "paid_time": T(0, 8), "created_time": T(0, 7),
                                "modified_time": T(0, 9), "amount": Decimal("1")}])
    bills = mk("bills", [{"billing_number": 1, "transaction_number": 1, "created_time": T(0, 10), "lines": []},
                         {"billing_number": 2, "transaction_number": 1, "created_time": T(0, 9), "lines": []}])
    got = rows_of(cleanup.realign_transaction_times(payments, bills), "transaction_number", "paid_time",
                  "created_time", "modified_time")
    assert got == [(1, T(0, 10, 30), T(0, 7, 30), T(0, 7)), (2, T(0, 8), T(0, 7), T(0, 9))]


def test_branch_contacts_two_managers_and_none(mk):
    branches = mk("branches", [{"branch_number": 1, "phones": ["9", "10"], "rooms": []},
                               {"branch_number": 2, "phones": ["1"], "rooms": []},
                               {"branch_number": 3, "phones": [], "rooms": []}])
    staff = mk("staff", [{"employee_num": 1, "branch_number": 1, "roles": ["Manager"], "first_name": "A", "last_name": "B"},
                         {"employee_num": 2, "branch_number": 1, "roles": ["Manager"], "first_name": "C", "last_name": "D"},
                         {"employee_num": 3, "branch_number": 3, "roles": ["Manager"], "first_name": "E", "last_name": "F"}])
    got = rows_of(reports.branch_contacts(branches, staff), "branch_number", "manager_num", "phone")
    assert got == [(1, 1, "10"), (1, 2, "10")]


def test_phone_caps_and_counts(mk):
    guests = mk("guests", [{"customer_num": 1, "phones": ["4", "3", "2", "1", "1"]}])
    staff = mk("staff", [{"employee_num": 2, "phones": ["0812", "0811"]}])
    assert rows_of(cleanup.cap_customer_phones(guests), "phone") == [("1",), ("2",), ("3",)]
    assert rows_of(audits.audit_phone_counts(guests, staff), "owner_kind", "owner_num", "phones") == [("customer", 1, 4)]


def test_new_bill_lines_follow_the_last_line(mk):
    bills = mk("bills", [{"billing_number": 1, "lines": [_line(1, "5")]}])
    req = bills.sparkSession.createDataFrame(
        [(2, 1, "x", Decimal("1")), (1, 1, "y", Decimal("2"))],
        "request_id long, billing_number long, line_name string, amount decimal(19,4)") \
        .withColumn("status", F.lit("Pending")).withColumn("discount", F.lit(None).cast("decimal(19,4)")) \
        .withColumn("employee_num", F.lit(None).cast("long"))
    out = intake.add_bill_lines(bills, req, as_of=dt.datetime(2026, 6, 15, 12)).outcome
    got = rows_of(out, "request_id", "line_number", "line_time")
    assert got == [(1, 2, dt.datetime(2026, 6, 15, 12, 0, 0, 1)), (2, 3, dt.datetime(2026, 6, 15, 12, 0, 0, 2))]


def test_csv_dump_keeps_text_and_reads_quoted_breaks(spark, tmp_path, small_dir):
    staff = spark.read.parquet(f"{small_dir}/staff.parquet")
    schema = scalar_schema(staff)
    header = ",".join(f.name.upper() if i % 2 else f.name for i, f in enumerate(schema.fields))
    first = ('7,"Ann, ""Jr""",,Lee ,"two\nlines",1990-02-03,F,1,s,sub,d,p,00123,500,0012345678901,'
             'th,,3')
    (tmp_path / "staff.csv").write_text(header + "\n" + first + "\n" + first + "\n")
    got = read_csv_dump(spark, str(tmp_path / "staff.csv"), schema).collect()
    assert len(got) == 2
    r = got[0]
    assert (r.employee_num, r.first_name, r.middle_name, r.nickname) == (7, 'Ann, "Jr"', None, "two\nlines")
    assert r.last_name == "Lee "
    assert (r.postal_code, r.citizen_id, r.daily_wage, r.birth_date) == ("00123", "0012345678901", 500,
                                                                           dt.date(1990, 2, 3))
