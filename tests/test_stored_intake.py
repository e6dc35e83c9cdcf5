"""What intake stores: kept whole, under the same ids when a stopped run is repeated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators.intake import IntakeResult, commit_intake
from lodgeflow.operators.numbering import position_by
from lodgeflow.plans import intake
from lodgeflow.plans.chains import run_intake_chain, stored_rows
from lodgeflow.sources.store import append_rows
from lodgeflow.sources.tables import Tables


def _bookings(spark, start, fail_at=None):
    """An outcome and two tables; `fail_at` names the one whose write is stopped."""
    def rows(name):
        df = spark.range(3).select((F.col("id") + start).alias("number"), F.lit(True).alias("accepted"))
        return df.where(F.raise_error(F.lit("stopped")).isNull()) if name == fail_at else df
    return IntakeResult(rows("outcome"), {"rentals": rows("rentals"), "bills": rows("bills")}, spark.range(5))


@pytest.mark.parametrize("stopped", ["outcome", "rentals", "bills"])
def test_a_stopped_run_repeats_with_the_same_ids(spark, tmp_path, stopped):
    root = str(tmp_path)

    def make(fail_at=None):
        before = stored_rows(spark, root, "r", ["book"], "rentals")
        return _bookings(spark, 1 if before is None else 100, fail_at)

    with pytest.raises(Exception, match="stopped"):
        run_intake_chain(spark, [("book", lambda: make(stopped))], root, "r")
    for _ in range(2):
        done = run_intake_chain(spark, [("book", make)], root, "r").collect()
        assert [tuple(r) for r in done] == [("book", 5, 3)]
        for table in ("rentals", "bills"):
            stored = stored_rows(spark, root, "r", ["book"], table).collect()
            assert sorted(r["number"] for r in stored) == [1, 2, 3]


def test_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = position_by(spark.range(1_000_000).select(F.xxhash64("id").alias("key")), "key", "at")
        n, distinct, low, high = numbered.agg(F.count("*"), F.count_distinct("at"), F.min("at"), F.max("at")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (n, distinct, low, high) == (1_000_000, 1_000_000, 1, 1_000_000)


def test_rejected_readings_are_not_stored(spark, small_dir):
    t = Tables(spark, small_dir)
    late = F.col("reading_number") % 5 == 0
    result = intake.bill_utilities(t.meter_readings.where(~late), t.meter_readings.where(late), t.rentals, t.bills)
    stored = commit_intake(result, intake_folder(spark), "bill_utilities", "r")
    kept = stored.new_rows["meter_readings"]
    assert kept.columns == t.meter_readings.columns
    accepted = {r[0] for r in stored.outcome.where("accepted").select("reading_number").collect()}
    assert sorted(r["reading_number"] for r in kept.collect()) == sorted(accepted)


def intake_folder(spark):
    from lodgeflow.session import run_folder

    return run_folder(spark, "test_intake")


def test_appended_rows_take_the_tables_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.sql("SELECT 1L AS id, timestamp_ntz'2024-01-01' AS at, 'x' AS note").write.parquet(path)
    rows = spark.createDataFrame([(2, dt.datetime(2024, 1, 2))], "id int, at timestamp_ntz")
    assert [r["id"] for r in append_rows(rows, path).collect()] == [2]
    assert sorted((r["id"], r["note"] or "") for r in spark.read.parquet(path).collect()) == [(1, "x"), (2, "")]
