"""Stopped intake runs: repeated with the same decisions and ids, whatever was added meanwhile."""

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators.intake import IntakeResult
from lodgeflow.operators.runs import IntakeRun
from lodgeflow.plans import bookings, intake
from lodgeflow.plans.chains import run_intake_chain
from lodgeflow.sources.tables import Tables


def _stopping(result, table):
    """The same result, except that writing ``table`` fails."""
    rows = result.new_rows[table]
    return IntakeResult(result.outcome, result.new_rows | {table: rows.where(F.raise_error(F.lit("stopped")).isNull())}, result.requests)


def test_blocks_follow_each_other_and_stay(spark, tmp_path):
    def reserve(run, ids):
        return IntakeRun(spark, str(tmp_path), run).reserve("bills", ids, F.lit(100))

    assert [reserve("a", 5), reserve("b", 0), reserve("c", 3), reserve("a", 5), reserve("d", 1)] == [100, 105, 105, 100, 108]


def test_two_runs_of_which_one_stops(spark, small_dir, tmp_path):
    t, root = Tables(spark, small_dir), str(tmp_path)
    first = F.col("reservation_number") % 3 == 0

    def book(which, stop=None):
        def make():
            result = bookings.book_with_stays(t.reservations.limit(0), t.rentals.limit(0), t.reservations.where(which), t.rentals.where(which))
            return _stopping(result, stop) if stop else result
        return [("book", make)]

    with pytest.raises(Exception, match="stopped"):
        run_intake_chain(spark, book(first, "rentals"), root, "a")
    run_intake_chain(spark, book(~first), root, "b")
    run_intake_chain(spark, book(first), root, "a")
    for table, key in (("reservations", "reservation_number"), ("rentals", "rental_number")):
        old = t.table(table).where(F.col("reservation_number").isNotNull())
        order = [r[0] for r in old.where(first).orderBy(key).select(key).collect()] + [r[0] for r in old.where(~first).orderBy(key).select(key).collect()]
        outcome = spark.read.parquet(f"{root}/book_outcome").where(F.col("kind") == table[:-1])
        assert {r["old_number"]: r["new_number"] for r in outcome.collect()} == {n: i for i, n in enumerate(order, 1)}
        stored = spark.read.parquet(f"{root}/{table}")
        assert sorted(r[0] for r in stored.select(key).collect()) == list(range(1, len(order) + 1))
    assert stored.agg(F.sum(F.size("periods"))).first() == old.agg(F.sum(F.size("periods"))).first()


def test_a_repeated_run_keeps_line_numbers(spark, small_dir, tmp_path):
    """Charges for readings keep their lines although the bills got others after the stop."""
    t, root = Tables(spark, small_dir), str(tmp_path)
    late = F.col("reading_number") % 5 == 0
    longer = t.bills.withColumn("lines", F.concat("lines", F.transform("lines", lambda x: x.withField("line_number", x["line_number"] + 50))))

    def charge(bills, stop=False):
        def make():
            result = intake.bill_utilities(t.meter_readings.where(~late), t.meter_readings.where(late), t.rentals, bills)
            return _stopping(result, "bill_lines") if stop else result
        return [("charge", make)]

    with pytest.raises(Exception, match="stopped"):
        run_intake_chain(spark, charge(t.bills, True), root, "a")
    before = spark.read.parquet(f"{root}/charge_outcome").select("reading_number", "billing_number", "line_number").where("line_number is not null").collect()
    run_intake_chain(spark, charge(longer), root, "a")
    lines = spark.read.parquet(f"{root}/bill_lines").select("billing_number", "line_number").collect()
    assert before and sorted(map(tuple, lines)) == sorted((r["billing_number"], r["line_number"]) for r in before)
