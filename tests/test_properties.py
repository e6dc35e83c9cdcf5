"""Properties that hold whatever the data: dense ids, partition independence, verdict
accounting, and free and busy rooms covering all rooms."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeflow.operators.numbering import position_by
from lodgeflow.plans import intake, lookups, reports
from lodgeflow.sources import model
from tests.oracle import compare_frames


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-2 ** 62, 2 ** 62), min_size=0, max_size=200, unique=True),
       parts=st.integers(1, 9))
def test_positions_are_dense_for_any_keys_and_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r["k"]: r["position"] for r in position_by(df, "k").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def _tables(spark, folder, parts):
    names = ["branches", "staff", "guests", "rentals", "bills", "payments", "reservations", "stock_entries",
             "supplies"]
    return {n: spark.read.parquet(f"{folder}/{n}.parquet").repartition(parts) for n in names}


def test_reports_do_not_depend_on_partitioning(spark, odd_dir):
    one, many = _tables(spark, odd_dir, 1), _tables(spark, odd_dir, 7)
    jobs = [
        lambda t: reports.customer_profile(t["guests"], t["rentals"]),
        lambda t: reports.top_monthly_transactions(t["bills"], t["payments"], t["rentals"], t["guests"]),
        lambda t: reports.supply_summary(t["stock_entries"], t["supplies"]),
        lambda t: reports.branch_rental_stats(t["rentals"]),
        lambda t: lookups.recent_customer_rentals(t["rentals"]),
        lambda t: lookups.branch_top_wage(t["payments"], t["staff"], t["branches"]),
    ]
    for job in jobs:
        compare_frames(job(many), job(one))


def test_every_request_is_accepted_or_rejected_once(spark, odd_dir):
    t = _tables(spark, odd_dir, 3)
    rentals = t["rentals"]
    req = (rentals.where(F.col("rental_number") % 3 == 0)
           .select(F.col("rental_number").alias("request_id"), "rental_type", "deposit", "start_time",
                   "end_time", "branch_number", "room_number", "booker_num", "reservation_number", "guests"))
    out = intake.open_rental_periods(rentals, t["bills"], t["staff"]).outcome
    assert out.count() == rentals.count()
    ids = [r[0] for r in out.where("accepted").select("billing_number").collect()]
    assert len(ids) == len(set(ids))
    res = intake.add_rentals(rentals, t["bills"], t["staff"], req)
    accepted = res.outcome.count()
    assert accepted == res.new_rows["rentals"].count() == res.new_rows["bills"].count()
    assert accepted <= req.count()


def test_free_and_busy_rooms_partition_all_rooms(spark, small_dir):
    t = _tables(spark, small_dir, 4)
    at = dt.datetime(2025, 3, 1, 12)
    status = reports.room_status(t["branches"], t["rentals"], t["reservations"], as_of=at)
    total = model.rooms(t["branches"]).count()
    free = status.where("occupancy = 'Free'").count()
    busy = status.where("occupancy = 'Occupied'").count()
    assert free + busy == total == status.count()
