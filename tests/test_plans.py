"""Physical plan shape of every batch job.

No row-at-a-time or Arrow Python evaluation, no Cartesian product or nested
loop join, and no single-partition exchange except under an aggregate (a
global total, or the per-partition counts of the numbering routine, whose
size is bounded by the partition count).
"""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.plans import updates
from lodgeflow.sources.tables import Tables

STREAMS = {"rental_period_stream", "stock_on_hand_stream", "utility_billing_stream"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in STREAMS)
#: Jobs in which each row depends on those decided before it.
IN_ORDER = {"assign_rooms"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        if name in IN_ORDER and op == "FlatMapGroupsInPandas":
            continue
        assert op not in plan, f"{name} uses {op}"
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = next(l for l in lines[i + 1:] if l.strip())
            assert re.search(r"(Hash|ObjectHash|Sort)Aggregate", child), f"{name}: {child.strip()}"


def test_supply_catalogue_is_broadcast(spark, small_dir):
    plan = _plan(jobs.supply_summary(spark, small_dir))
    assert "BroadcastExchange" in plan and "supplies.parquet" in plan


@pytest.mark.parametrize("name", ["audit_entry_types", "audit_withdrawn_totals", "rental_supply_usage",
                                  "returnable_on_hand", "supply_summary", "weekly_supply_usage"])
def test_ledger_is_hashed_not_sorted(spark, small_dir, name):
    assert "SortAggregate" not in _plan(getattr(jobs, name)(spark, small_dir))


@pytest.mark.parametrize("name", ["customer_rentals", "expiring_rentals"])
def test_rentals_are_read_once(spark, small_dir, name):
    scans = [l for l in _plan(getattr(jobs, name)(spark, small_dir)).splitlines() if "FileScan" in l and "rentals.parquet" in l]
    assert len(scans) == 1


def test_updates_read_their_table_once(spark, small_dir):
    t = Tables(spark, small_dir)
    patches = spark.createDataFrame([(1, 5, None)], "transaction_number long, amount int, check_in_date date").withColumn("reservation_number", F.lit(1))
    for result, table in ((updates.update_payroll_amounts(t.payments, patches), "payments"), (updates.update_check_in_dates(t.reservations, patches), "reservations")):
        assert _plan(result).count(f"{table}.parquet") == 1
