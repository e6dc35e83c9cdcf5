"""Misspelt names, chains of matches and date searches, against plain comparisons of everything."""

import datetime as dt
import random

from lodgeflow.operators import spelling
from lodgeflow.operators.spelling import spelled, within_one_edit
from lodgeflow.plans.identities import employees_named, guest_identities
from lodgeflow.plans.vacancies import free_for, taken_nights, vacancy_calendar
from lodgeflow.sources.tables import Tables


def one_edit(a, b):
    """Whether two texts are at most one inserted, deleted or replaced character apart."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:] and len(a) == len(b))


def test_all_names_within_one_edit_are_found(spark):
    rng = random.Random(1)
    names = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(1, 5))) for _ in range(120)})
    frame = spark.createDataFrame([(n, i % 3) for i, n in enumerate(names)] + [(None, 1)], "name string, day int")
    got = {(r["a"]["name"], r["b"]["name"]) for r in within_one_edit(frame, frame, ["name"], ["day"]).collect()}
    assert got == {(a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i % 3 == j % 3 and one_edit(a, b)}


def test_crowded_days_find_the_same_names(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CROWD", 15)
    rng = random.Random(2)
    rows = sorted({(rng.choice(["", "a", "ab", "abé", "aab"]), "".join(rng.choice("bé") for _ in range(rng.randint(1, 4))), int(i < 12)) for i in range(150)})
    assert sum(r[2] == 0 for r in rows) > 15 > sum(r[2] == 1 for r in rows) > 0
    frame = spark.createDataFrame([*rows, rows[0], ("a", None, 0), ("a", "b", None)], "first string, last string, day int")
    got = [(tuple(r["a"]), tuple(r["b"])) for r in within_one_edit(frame, frame, ["first", "last"], ["day"]).collect()]
    assert sorted(got) == [(a, b) for a in rows for b in rows if a[2] == b[2] and one_edit(a[0], b[0]) and one_edit(a[1], b[1])]


def test_names_and_their_forms_are_never_broadcast(spark, small_dir):
    names = Tables(spark, small_dir).guests.select("birth_date", spelled("first_name").alias("first"), spelled("last_name").alias("last"))
    for equal in (["birth_date"], []):
        plan = within_one_edit(names, names, ["first", "last"], equal)._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
        assert all("LeftAnti" in j or "LeftSemi" in j for j in joins), joins  # only the short list of crowded days


def test_guests_linked_through_others_are_one_person(spark):
    # Guests made up for the test.
    day = dt.date(1990, 1, 1)
    rows = [(i, day, f"Jo{'n' * i}", "Ek", None, None, []) for i in range(1, 9)]  # each one letter longer than the one before
    rows += [(20, day, "Ann", "Ek", " A1 ", None, []), (21, None, None, None, "a1", "X@y", []), (22, None, "", "", "", "x@Y ", ["p"]), (23, None, None, None, None, "", ["P "]), (24, day, "", "Ek", None, None, [])]
    guests = spark.createDataFrame([(*r[:-1], [(p,) for p in r[-1]]) for r in rows],
                                   "customer_num long, birth_date date, first_name string, last_name string, citizen_id string, email string, passports array<struct<passport_number:string>>")
    got = {r["customer_num"]: (r["person_num"], r["registrations"]) for r in guest_identities(guests).collect()}
    assert got == {i: (1, 8) for i in range(1, 9)} | {i: (20, 4) for i in range(20, 24)} | {24: (24, 1)}


def test_employees_are_found_by_misspelt_names(spark, small_dir):
    staff = Tables(spark, small_dir).staff
    rows = [(r["employee_num"], r["first_name"].strip().lower(), r["last_name"].strip().lower()) for r in staff.collect()]
    probes = [(i, first[1:] or "x", last + "x") for i, (_, first, last) in enumerate(rows[:20])]
    got = {(r["probe_id"], r["employee_num"]) for r in employees_named(staff, spark.createDataFrame(probes, "probe_id long, first_name string, last_name string")).collect()}
    assert got == {(i, n) for i, f, m in probes for n, first, last in rows if one_edit(f, first) and one_edit(m, last)} and len(got) >= 20


def test_one_calendar_answers_many_searches(spark, small_dir):
    t = Tables(spark, small_dir)
    calendar = vacancy_calendar(t.branches, t.rentals, t.reservations).cache()
    searches = [(i, dt.date(2026, 6, 15) + dt.timedelta(days=11 * i), dt.date(2026, 6, 15) + dt.timedelta(days=11 * i + 1 + i % 9)) for i in range(20)]
    got = {tuple(r) for r in free_for(calendar, spark.createDataFrame(searches, "search_id int, check_in date, check_out date")).collect()}
    rooms = {(b["branch_number"], r["room_number"]) for b in t.branches.collect() for r in b["rooms"]}
    stays = taken_nights(t.rentals, t.reservations).collect()
    busy = {(i, s["branch_number"], s["room_number"]) for i, a, b in searches for s in stays if s["start"] < b and s["end"] > a}
    assert got == {(i, *room) for i, _, _ in searches for room in rooms} - busy
