"""Accept/reject splitting and numbering for batch intake jobs.

A request that fails a check gets the first failing reason and adds no row
anywhere; accepted requests are numbered after the existing table in
request_id order. Bill lines are numbered per bill after its highest line.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.numbering import position_by
from lodgeflow.operators.runs import active_run, keep
from lodgeflow.sources.store import path_exists


@dataclass
class IntakeResult:
    """What an intake run produced: one outcome row per request, and the new rows to
    append to each table (only from accepted requests). ``requests`` is what was asked, where an
    outcome lists something else (rooms, objects, accepted rows)."""

    outcome: DataFrame
    new_rows: dict[str, DataFrame] = field(default_factory=dict)
    requests: DataFrame | None = None


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check whose condition is true, else null (accepted)."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def with_verdict(df: DataFrame, *checks: tuple[Column, str]) -> DataFrame:
    """Add ``reason`` (first failing check) and ``accepted``, and store the judged batch.

    The batch is written to the shared checkpoint folder here, once: the
    lookups behind the verdict run a single time, every id and table written
    afterwards derives from the same stored rows, and a task re-run after a
    lost executor reads them back instead of recomputing. Within an intake run
    (``operators.runs``) a retry reads them back too.
    """
    judged = (df.withColumn("reason", first_reason(*checks))
              .withColumn("accepted", F.col("reason").isNull()))
    return keep(judged, "judged_batch")


def number_accepted(df: DataFrame, key: str, base_max: Column, out: str) -> DataFrame:
    """Give accepted rows ``out`` = ``base_max`` + position by ``key`` among accepted rows;
    rejected rows get null.

    ``df`` is a judged batch (see ``with_verdict``), already stored, so the
    positions are computed from stored rows - cheaply, and the same every time
    a later step (line numbering, each table's new rows) reads them.
    """
    return number_accepted_as(df, key, {out: base_max})


def number_accepted_as(df: DataFrame, key: str, sequences: dict[str, Column]) -> DataFrame:
    """``number_accepted`` for several id columns that follow the same request order
    (``{out: base_max}``): positions are computed once and offset per sequence. An intake run
    numbers from the block that it has reserved instead."""
    acc = df.where(F.col("accepted")).select(key)
    run = active_run()
    if run:
        ids = acc.count()
        sequences = {out: F.lit(run.reserve(out, ids, base)) for out, base in sequences.items()}
    pos = position_by(acc, key, "_acc_pos").select(
        key, *[(F.coalesce(base, F.lit(0)) + F.col("_acc_pos")).cast("long").alias(out)
               for out, base in sequences.items()])
    return df.join(pos, key, "left")


def highest_lines(bills: DataFrame) -> DataFrame:
    """Per bill, its highest line number (0 when it has none).

    Grouped by bill, so rows appended for the same bill by an earlier step of
    a chain are taken into account; the grouping shares its partitioning with
    the join that follows.
    """
    top = F.array_max(F.transform("lines", lambda l: l["line_number"]))
    return (bills.select("billing_number", top.alias("_m")).groupBy("billing_number")
            .agg(F.coalesce(F.max("_m"), F.lit(0)).alias("_top_line")))


def number_lines(df: DataFrame, bills: DataFrame, order: list[Column | str],
                 active: Column | None = None, out: str = "line_number") -> DataFrame:
    """Number new lines per bill after the bill's highest existing line.

    Rows where ``active`` is false (or that have no billing_number) get null.
    ``line_rank`` keeps each row's rank within its bill.
    Only the bills the batch touches are read for their highest line (a
    semi-join that adaptive execution broadcasts from the small batch side),
    and the window is per bill, which holds a handful of lines.
    """
    active = F.col("billing_number").isNotNull() if active is None else (
        active & F.col("billing_number").isNotNull())
    df = df.withColumn("_active", F.coalesce(active, F.lit(False)))
    live = df.where("_active")
    touched = bills.join(live.select("billing_number").distinct(), "billing_number", "left_semi")
    live = live.join(highest_lines(touched), "billing_number", "left")
    w = Window.partitionBy("billing_number").orderBy(*order)
    live = (live.withColumn("line_rank", F.row_number().over(w))
            .withColumn(out, (F.coalesce("_top_line", F.lit(0)) + F.col("line_rank")).cast("int")))
    idle = (df.where(~F.col("_active"))
            .withColumn("_top_line", F.lit(None).cast("int"))
            .withColumn("line_rank", F.lit(None).cast("int"))
            .withColumn(out, F.lit(None).cast("int")))
    numbered = live.unionByName(idle).drop("_active", "_top_line")
    # A bill may have got other lines by the time that a stopped run is repeated.
    return active_run().kept(numbered, "numbered_lines") if active_run() else numbered


def commit_intake(result: IntakeResult, root: str, job: str, run_id: str) -> IntakeResult:
    """Store an intake run and return it as stored: the outcome first, then each table's new
    rows, then a done marker that holds the number of requests.

    Every write lands in a folder of this job and run, so a retry after a stop replaces what
    the stopped attempt left and never adds rows twice. A run that is done is only read back.
    """
    spark = result.outcome.sparkSession
    paths = {name: f"{root}/{name}/job={job}/run={run_id}" for name in result.new_rows}
    outcome, done = f"{root}/{job}_outcome/run={run_id}", done_marker(root, job, run_id)
    if not path_exists(spark, f"{done}/_SUCCESS"):
        result.outcome.write.mode("overwrite").parquet(outcome)
        for name, rows in result.new_rows.items():
            rows.write.mode("overwrite").parquet(paths[name])
        asked = result.outcome if result.requests is None else result.requests
        asked.agg(F.count(F.lit(1)).alias("requests")).write.mode("overwrite").parquet(done)
    return IntakeResult(spark.read.parquet(outcome), {n: spark.read.parquet(p) for n, p in paths.items()},
                        result.requests)


def done_marker(root: str, job: str, run_id: str) -> str:
    """Folder that exists, complete, once a job of a run has stored everything."""
    return f"{root}/_done/job={job}/run={run_id}"
