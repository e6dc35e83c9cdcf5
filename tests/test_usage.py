"""Lent supplies against handing units back one entry at a time, and erasing twice."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.plans.erasure import erase_old_guests
from lodgeflow.sources.tables import Tables


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_units_come_back_in_order(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    minutes = {s["supply_number"]: s["return_window_minutes"] for s in t.supplies.collect() if (s["supply_type"] or "").strip().upper() == "R"}
    shelves = defaultdict(dict)
    for e in t.stock_entries.collect():
        supply, kind = e["supply_number"] or e["returning_supply_number"], (e["entry_type"] or "").strip().upper()
        if supply in minutes and (e["quantity"] or 0) > 0 and kind in "WR":
            shelves[e["branch_number"], supply][e["entry_number"]] = (e["overseen_time"], e["entry_number"], kind, e["quantity"])
    want = {}
    for (_, supply), entries in shelves.items():
        out = []  # entry, units out
        for time, number, kind, quantity in sorted(entries.values()):
            if kind == "W":
                due = None if minutes[supply] is None else time + dt.timedelta(minutes=minutes[supply])
                want[number] = [due, 0, 0, quantity]
                out.append(number)
            while kind == "R" and quantity and out:
                row = want[out[0]]
                back = min(quantity, row[3])
                row[1 if row[0] is None or time <= row[0] else 2] += back
                row[3] -= back
                quantity -= back
                if row[3] == 0:
                    out.pop(0)
    got = {r["entry_number"]: [r["due_time"], r["on_time"], r["late"], r["still_out"]] for r in jobs.overdue_returns(spark, t).collect()}
    assert got == want and len(want) > 50


def test_erasing_again_changes_nothing(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    first = erase_old_guests(t.guests, t.reservations, t.rentals, str(tmp_path / "1"))
    assert 0 < first.where("erased").count() < t.guests.count() == first.count()
    stored = [spark.read.parquet(str(tmp_path / f"1/{n}")) for n in ("guests", "reservations")]
    assert stored[1].count() == t.reservations.count()
    old = stored[1].where("customer_num is null and check_out_date < '2023-06-15'")
    assert old.where("booking_contact is not null or booking_last_name is not null").count() == 0
    erase_old_guests(*stored, t.rentals, str(tmp_path / "2"))
    for before, name in zip(stored, ("guests", "reservations"), strict=True):
        again = spark.read.parquet(str(tmp_path / f"2/{name}"))
        digest = F.bit_xor(F.xxhash64(F.to_json(F.struct(*before.columns))))
        assert again.agg(digest).first() == before.agg(digest).first()
