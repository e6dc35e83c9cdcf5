"""Occupancy and overdue bills against brute-force Python on hand-made rows.

All rows are made up for these tests.
"""

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from lodgeflow.plans import reports


def test_branch_occupancy_matches_night_by_night_count(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 20, 12)
    rentals, nights = [], defaultdict(set)
    for n in range(120):
        branch, room = rnd.randint(1, 3), rnd.choice([101, 102, 103])
        periods = []
        for _ in range(rnd.randint(0, 3)):
            start = base + dt.timedelta(days=rnd.randint(0, 90), hours=rnd.randint(0, 23))
            end = start + dt.timedelta(days=rnd.randint(-1, 45), hours=rnd.randint(0, 20))
            if rnd.random() < 0.1:
                end = None
            periods.append({"start_time": start, "end_time": end})
            if end is not None:
                d = start.date()
                while d < end.date():
                    nights[(branch, d.year, d.month)].add((room, d))
                    d += dt.timedelta(days=1)
        rentals.append({"rental_number": n, "branch_number": branch, "room_number": room,
                        "guests": [], "periods": periods})
    rentals_df = spark.createDataFrame(rentals, _schema(spark, "rentals"))
    branches_df = spark.createDataFrame(
        [{"branch_number": b, "phones": [], "rooms": [{"room_number": r} for r in (101, 102, 103, 104)]}
         for b in (1, 2, 3)], _schema(spark, "branches"))
    got = {(r.branch_number, r.year, r.month): (r.occupied_nights, r.available_nights)
           for r in reports.branch_occupancy(branches_df, rentals_df).collect()}
    want = {k: (len(v), 4 * calendar.monthrange(k[1], k[2])[1]) for k, v in nights.items() if v}
    assert got == want


def _schema(spark, table):
    import os
    root = os.environ["TEST_DATA_DIR"]
    return spark.read.parquet(f"{root}/sf0.001/{table}.parquet").schema


def test_overdue_bills_keeps_old_pending_lines_of_unpaid_bills(spark):
    as_of = dt.datetime(2026, 6, 15, 12)
    old, recent = dt.datetime(2026, 4, 1, 9), dt.datetime(2026, 6, 10, 9)

    def line(n, status, t, amount):
        return {"line_number": n, "status": status, "line_time": t, "amount": Decimal(amount)}
    bills = spark.createDataFrame([
        {"billing_number": 1, "rental_number": 7, "customer_num": 5,
         "lines": [line(1, " pending", old, "10"), line(2, "Pending", recent, "5"), line(3, "Paid", old, "99")]},
        {"billing_number": 2, "rental_number": 7, "customer_num": 5, "lines": [line(1, "Pending", recent, "3")]},
        {"billing_number": 3, "rental_number": 7, "customer_num": 5, "transaction_number": 1,
         "lines": [line(1, "Pending", old, "3")]},
        {"billing_number": 4, "rental_number": 8, "customer_num": 6, "lines": []}], _schema(spark, "bills"))
    rentals = spark.createDataFrame([{"rental_number": 7, "branch_number": 2, "guests": [], "periods": []}],
                                    _schema(spark, "rentals"))
    guests = spark.createDataFrame([{"customer_num": 5, "first_name": "A", "last_name": "B"}],
                                   _schema(spark, "guests"))
    rows = reports.overdue_bills(bills, rentals, guests, as_of, days=30).collect()
    assert [(r.billing_number, r.branch_number, r.customer_name, r.pending_lines, r.pending_amount,
             r.oldest_pending, r.days_overdue) for r in rows] == [
        (1, 2, "A B", 2, Decimal("15"), old, 75)]
