"""Children merged into stored parent tables: seen by reports, added once, other buckets untouched."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lodgeflow.plans import intake, reports
from lodgeflow.plans.merging import merge_intake
from lodgeflow.sources.parents import merge_children, read_parents, store_parents
from lodgeflow.sources.tables import Tables


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files if "bucket=" in d}


def test_children_are_added_once_and_only_their_buckets_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "bills")
    child = "array<struct<line_number:int,amount:int,note:string>>"
    rows = [(i, "x", [(1, 5, None)] * (i % 3)) for i in range(200)] + [(500, None, None)]
    store_parents(spark.createDataFrame(rows, f"billing_number long, other string, lines {child}"), "billing_number", path)
    before = _files(path)
    sent = [(7, 1, 5), (7, 2, 9), (7, 2, 9), (9, 1, 5), (500, 1, 1), (999, 1, 1)]  # 7 holds (1, 5) already, 9 holds nothing
    batch = spark.createDataFrame(sent, "billing_number long, line_number int, amount int")
    got = {r["billing_number"]: (r["children"], r["added"]) for r in merge_children(batch, "billing_number", "lines", path).collect()}
    assert (got[7], got[9], got[500], got[999], got[8]) == ((2, 1), (1, 1), (1, 1), (None, 0), (2, 0)) and len(got) == 202
    table = {r["billing_number"]: r for r in read_parents(spark, path).collect()}
    assert len(table) == 201 and [tuple(x) for x in table[7]["lines"]] == [(1, 5, None), (2, 9, None)] and table[7]["other"] == "x"
    after = _files(path)
    rewritten = {os.path.dirname(f) for f in before if after.get(f) != before[f]}
    assert 1 <= len(rewritten) <= 3 < len({os.path.dirname(f) for f in before})
    assert merge_children(batch, "billing_number", "lines", path).agg(F.sum("added")).first()[0] == 0
    assert _files(path) == after


def test_reports_see_what_intake_adds(spark, small_dir, tmp_path):
    t, root = Tables(spark, small_dir), str(tmp_path)
    for table, key in (("rentals", "rental_number"), ("bills", "billing_number"), ("inspections", "inspection_number")):
        store_parents(t.table(table), key, f"{root}/{table}")
    as_of = dt.datetime(2026, 6, 15, 12)

    def overdue():
        return {r["billing_number"]: r["pending_lines"] for r in reports.overdue_bills(read_parents(spark, f"{root}/bills"), t.rentals, t.guests, as_of).collect()}

    before = overdue()
    unpaid = min(before)
    line = spark.createDataFrame([(1, unpaid, "Late fee", 10, "Pending", 0, 1)], "request_id long, billing_number long, line_name string, amount int, status string, discount int, employee_num long")
    for _ in range(2):
        merge_intake(intake.add_bill_lines(t.bills, line, as_of), root)
    assert overdue() == before | {unpaid: before[unpaid] + 1}

    rental = t.rentals.where("rental_type = 'M'").agg(F.max("rental_number")).first()[0]
    renewal = spark.createDataFrame([(rental, dt.datetime(2028, 1, 1), 6000)], "request_id long, start timestamp_ntz, fee int")
    merge_intake(intake.renew_rental_periods(t.rentals, t.bills, t.staff, renewal), root)
    period = read_parents(spark, f"{root}/rentals").where(F.col("rental_number") == rental).select(F.element_at("periods", -1).alias("p")).first()["p"]
    bill = read_parents(spark, f"{root}/bills").where(F.col("billing_number") == period["billing_number"]).first()
    assert period["start_time"] == dt.datetime(2028, 1, 1) and bill["rental_number"] == rental and [x["line_name"] for x in bill["lines"]] == ["Rental Fee"]

    inspection, found_in = t.inspections.agg(F.max("inspection_number")).first()[0], t.inspections
    damage = spark.createDataFrame(
        [(1, inspection, "Broken lamp", "minor", 1, 1, as_of, 1, "Replace", "Repairing", 2, 0)],
        "request_id long, inspection_number long, description string, severity string, object_number long, manager_num long, approved_time timestamp_ntz, "
        "inspector_num long, task_description string, category string, requester_num long, fee int")
    merge_intake(intake.record_damages(found_in, t.rentals, t.bills, damage), root)
    seen = reports.inspection_maintenance(read_parents(spark, f"{root}/inspections"), t.rentals)
    assert seen.count() >= reports.inspection_maintenance(t.inspections, t.rentals).count()
    stored = read_parents(spark, f"{root}/inspections").where(F.col("inspection_number") == inspection).first()["damages"][-1]
    assert stored["description"] == "Broken lamp" and stored["maintenance"]["description"] == "Replace"
