"""Whole runs made of several jobs: the data repair, and ordered intake chains.

Both write every table they produce to new folders and can be restarted:
a finished step leaves a success marker and is skipped on the next attempt,
and each step's writes are keyed by the run id, so a retried step rewrites
its own folders instead of adding rows twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.intake import IntakeResult, commit_intake, done_marker
from lodgeflow.operators.runs import intake_run
from lodgeflow.plans import cleanup
from lodgeflow.sources import model
from lodgeflow.sources.store import path_exists
from lodgeflow.sources.tables import Tables


def _summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Repair

def _cap(phones, k: int = 3):
    return F.slice(F.array_sort(F.array_distinct(F.filter(phones, lambda p: p.isNotNull()))), 1, k)


def repaired_tables(t: Tables, reassignments: DataFrame, object_patches: DataFrame,
                    fill: int = 5, percent: int = 54, seed: int = 42) -> dict[str, DataFrame]:
    """Apply the whole repair in its fixed order and return each repaired table.

    Order: move employees; backfill task requesters; cap customer and employee
    phones; widen meter readings; relabel a seeded sample of entries as
    withdrawals, then repair quantities (so returns relabelled as withdrawals
    are not doubled); realign billed transaction times; sync inspection rooms;
    remap task categories; recompute rental ends; patch room objects. Nested
    lists are rewritten inside each row with ``transform``, without a shuffle.
    """
    staff = cleanup.reassign_employees(t.staff, reassignments).withColumn("phones", _cap("phones"))
    guests = t.guests.withColumn("phones", _cap("phones"))
    readings = cleanup.conform_schema(t.meter_readings, cleanup.meter_readings_v2_schema(t.meter_readings))

    relabelled = cleanup.relabel_entry_sample(t.stock_entries, percent, seed)
    entries = (model.entries(t.stock_entries).drop("entry_type")
               .join(relabelled, "entry_number"))
    entries = cleanup.repair_entry_quantities(entries.select(*t.stock_entries.columns), fill)

    payments = cleanup.realign_transaction_times(t.payments, t.bills)

    mapping = cleanup.CATEGORY_MAPPING

    def fix_task(m):
        cat = m["category"]
        new_cat = cat
        for old, std in mapping.items():
            new_cat = F.when(cat == F.lit(old), F.lit(std)).otherwise(new_cat)
        return (m.withField("requester_num", F.array_min(m["employees"]))
                .withField("category", new_cat))

    inspections = cleanup.sync_inspection_rooms(t.inspections, t.rentals).withColumn(
        "damages", F.transform("damages", lambda d: d.withField(
            "maintenance", F.when(d["maintenance"].isNotNull(), fix_task(d["maintenance"])))))

    rentals = cleanup.recompute_rental_ends(t.rentals)
    branches = _patch_branch_objects(t.branches, object_patches)
    return {"staff": staff, "guests": guests, "meter_readings": readings, "stock_entries": entries,
            "payments": payments, "inspections": inspections, "rentals": rentals, "branches": branches}


def _patch_branch_objects(branches: DataFrame, patches: DataFrame) -> DataFrame:
    """Rewrite branches.rooms.objects with object patches (move-in time, optional model).

    Objects are exploded, patched by join and gathered back per room and branch;
    a branch holds at most a few hundred rooms, so each regrouped list is small.
    """
    patched = cleanup.patch_room_objects(branches, patches)
    obj_fields = [f.name for f in branches.schema["rooms"].dataType.elementType["objects"]
                  .dataType.elementType.fields]
    per_room = (patched.groupBy("branch_number", "room_number")
                .agg(F.array_sort(F.collect_list(F.struct(*obj_fields))).alias("_objects")))
    rooms = (model.rooms(branches).join(per_room, ["branch_number", "room_number"], "left")
             .select("branch_number", F.struct(
                 "room_number", "room_size", "room_floor",
                 F.coalesce("_objects", "objects").alias("objects")).alias("room")))
    per_branch = (rooms.groupBy("branch_number")
                  .agg(F.array_sort(F.collect_list("room")).alias("_rooms")))
    return (branches.join(per_branch, "branch_number", "left")
            .withColumn("rooms", F.coalesce("_rooms", "rooms")).drop("_rooms")
            .select(*branches.columns))


def repair_tables(t: Tables, reassignments: DataFrame, object_patches: DataFrame,
                  out_root: str) -> DataFrame:
    """Run the repair and write every repaired table to ``out_root/<table>`` (a new folder);
    returns (table_name, rows) of what was written. A table already written by an
    earlier attempt of the same run is kept."""
    spark = t.spark
    written = {}
    for name, df in repaired_tables(t, reassignments, object_patches).items():
        path = f"{out_root}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        written[name] = path
    return _summary(spark, written)


# Intake chains

Step = tuple[str, Callable[[], IntakeResult]]


def run_intake_chain(spark: SparkSession, steps: list[Step], out_root: str, run_id: str) -> DataFrame:
    """Run intake steps in the given (dependency) order and persist each one.

    Each step's numbered outcome is written first, then its new rows, then a
    done marker, all under ``run=<run_id>``; a step whose marker exists is
    skipped and a step without one is redone with the same verdicts and ids
    (``operators.runs``), so a run restarted after a stop continues where it stopped
    without new ids or duplicate rows, also when other runs have added rows since.
    All runs that add to the same tables share ``out_root``.
    Returns (job, requests, accepted) per step.
    """
    summaries = []
    for job, make in steps:
        done = done_marker(out_root, job, run_id)
        if not path_exists(spark, f"{done}/_SUCCESS"):
            with intake_run(spark, out_root, f"{run_id}/{job}"):
                result = make()
            commit_intake(result, out_root, job, run_id)
        stored = spark.read.parquet(f"{out_root}/{job}_outcome/run={run_id}")
        # An outcome may list several rows for one request, such as its rooms or shifts.
        passed = F.col("accepted") if "accepted" in stored.columns else F.lit(True)
        accepted = F.count_distinct(F.when(passed, F.col("request_id"))) if "request_id" in stored.columns else F.count_if(passed)
        summaries.append(spark.read.parquet(done).crossJoin(stored.agg(accepted.alias("accepted")))
                         .select(F.lit(job).alias("job"), "requests", "accepted"))
    return reduce(DataFrame.unionByName, summaries)


def stored_rows(spark: SparkSession, out_root: str, run_id: str, jobs: list[str], table: str) -> DataFrame | None:
    """Rows that finished steps of a run stored for ``table``; None when there are none. What a
    stopped step left behind is not read, so its retry gives the same ids again."""
    paths = [f"{out_root}/{table}/job={job}/run={run_id}" for job in jobs
             if path_exists(spark, f"{done_marker(out_root, job, run_id)}/_SUCCESS")]
    parts = [spark.read.parquet(p) for p in paths if path_exists(spark, p)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None
