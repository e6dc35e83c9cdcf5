"""Structured Streaming jobs over arriving table files.

Each job reads new Parquet files of one table as a stream, keeps its state in
a checkpoint folder (so a restart neither skips nor repeats input), and writes
results either as a complete snapshot (stock on hand) or as per-batch folders
that a replayed batch overwrites (rental periods, utility charges). The final
state always equals the batch computation over the whole table, whatever the
micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lodgeflow.functions import code, entry_supply, room_label
from lodgeflow.operators.intake import number_lines
from lodgeflow.operators.intervals import earliest_covering_bill
from lodgeflow.plans import intake
from lodgeflow.session import store_reliably
from lodgeflow.sources import model
from lodgeflow.sources.store import path_exists, write_batch


#: Files a micro-batch reads at most.
FILES_PER_BATCH = 256


def table_stream(spark: SparkSession, source: str, like: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files matching ``source`` (a folder or a glob), with the schema of
    the table at ``like``; ``files_per_batch`` bounds each micro-batch."""
    schema = spark.read.parquet(like).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Every batch folder written under ``path`` (None before the first batch writes one)."""
    if not path_exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*")


# Stock on hand

def on_hand_state(entries: DataFrame) -> DataFrame:
    """Counted entries folded per (branch, supply): copies once, unknown types, entries with
    no supply or no quantity ignored. Works on a stream or a table."""
    kind = code("entry_type")
    counted = (entries.dropDuplicates(["entry_number"])
               .withColumn("supply_number", entry_supply())
               .withColumn("kind", kind)
               .where(F.col("supply_number").isNotNull() & F.col("quantity").isNotNull()
                      & F.col("kind").isin("P", "R", "W")))

    def total(k):
        return F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("quantity"))), F.lit(0)).cast("long")

    return counted.groupBy("branch_number", "supply_number").agg(
        F.count(F.lit(1)).alias("entries"), total("P").alias("received"), total("R").alias("returned"),
        total("W").alias("withdrawn"), F.max("overseen_time").alias("last_entry_time"))


def _with_on_hand(state: DataFrame) -> DataFrame:
    return state.select("branch_number", "supply_number", "entries", "received", "returned", "withdrawn",
                        (F.col("received") + F.col("returned") - F.col("withdrawn")).alias("on_hand"),
                        "last_entry_time")


def stock_on_hand_stream(spark: SparkSession, source: str, like: str, checkpoint: str,
                         out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep each branch's on-hand quantity per supply current as ledger entries stream in.

    Dedup and sums are Spark streaming state (restored from ``checkpoint`` on
    restart, so nothing is counted twice); every batch writes the complete
    state as a snapshot, and the latest snapshot is returned.
    """
    state = on_hand_state(table_stream(spark, source, like, files_per_batch))
    writer = (state.writeStream.outputMode("complete")
              .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)))
    _run(writer, checkpoint)
    snaps = _batches(spark, out)
    if snaps is None:
        return _with_on_hand(on_hand_state(spark.read.parquet(like).limit(0)))
    latest = snaps.agg(F.max("batch")).scalar()
    return _with_on_hand(snaps.where(F.col("batch") == latest).drop("batch"))


# Rental periods

PERIOD_COLUMNS = ["rental_number", "period_start", "period_end", "fee", "customer_num", "manager_num",
                  "accepted"]


def rental_periods_batch(rentals: DataFrame, staff: DataFrame) -> DataFrame:
    """First period, fee, customer and manager of each rental in ``rentals`` (with the
    period category, M or D, for the rows written)."""
    r = intake._first_period(rentals.select("rental_number", "rental_type", "start_time", "end_time",
                                            "branch_number", F.get("guests", 0).alias("customer_num")))
    r = intake._with_manager(r, staff)
    return r.select(*PERIOD_COLUMNS[:-1], F.col("_type_ok").alias("accepted"),
                    code("rental_type").alias("period_category"))


def rental_period_stream(spark: SparkSession, source: str, like: str, staff: DataFrame,
                         bills: DataFrame, checkpoint: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Open the first period, bill and Pending 'Rental Fee' line of each arriving rental.

    Each micro-batch numbers its bills after the stored bills and every earlier
    batch (read from a one-row high-water mark per batch, not from the earlier
    output), and writes to folders named by batch id; a replayed batch rewrites
    its own folders with the same numbers, so no period is opened twice.
    """
    base_max = F.lit(bills.agg(F.max("billing_number")).first()[0] or 0)  # read once, not in every batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        periods = rental_periods_batch(batch.dropDuplicates(["rental_number"]), staff)
        marks = _batches(spark, f"{out}/high_water")
        prior = F.lit(0)
        if marks is not None:
            prior = marks.where(F.col("batch") < batch_id).agg(F.max("billing_number")).scalar()
        start = F.greatest(F.coalesce(base_max, F.lit(0)), F.coalesce(prior, F.lit(0)))
        numbered = intake.number_accepted(periods, "rental_number", start, "billing_number").persist()
        try:
            write_batch(numbered, f"{out}/periods", batch_id)
            new_bills, lines, _ = intake._period_rows(numbered.where("accepted"))
            write_batch(new_bills, f"{out}/bills", batch_id)
            write_batch(lines, f"{out}/bill_lines", batch_id)
            high = numbered.agg(F.greatest(F.max("billing_number"), start).alias("billing_number"))
            write_batch(high, f"{out}/high_water", batch_id)
        finally:
            numbered.unpersist()

    writer = table_stream(spark, source, like, files_per_batch).writeStream.foreachBatch(handle)
    _run(writer, checkpoint)
    done = _batches(spark, f"{out}/periods")
    if done is None:
        return rental_periods_batch(spark.read.parquet(like).limit(0), staff).select(*PERIOD_COLUMNS)
    return done.select(*PERIOD_COLUMNS)


# Utility charges

ROOM_BUCKETS = 64


def _room_bucket():
    """A stable hash bucket of the room, used to partition the stored readings."""
    return F.pmod(F.xxhash64("branch_number", "room_number"), F.lit(ROOM_BUCKETS)).cast("int")


ROOM = ["branch_number", "room_number"]
CHARGE_COLUMNS = ["reading_number", *ROOM, "recorded_time", "previous_reading_number", "electricity_delta", "water_delta",
                  "charge", "billing_number"]


def _metered(readings: DataFrame) -> DataFrame:
    return (readings.dropDuplicates(["reading_number"])
            .where(F.col("electricity_units").isNotNull() & F.col("water_units").isNotNull())
            .select("reading_number", "recorded_time", "electricity_units", "water_units", *ROOM))


def price_readings(readings: DataFrame, rentals: DataFrame, electricity_rate: float = 8.0,
                   water_rate: float = 22.0) -> DataFrame:
    """Charge each reading against the room's previous reading by recorded time (ties: higher
    reading number); a room's first reading is a baseline with no row. The bill is that of
    the earliest-starting covering period of the room's rentals."""
    clean = _metered(readings)
    return _priced(clean, clean, rentals, electricity_rate, water_rate)


def _priced(targets: DataFrame, among: DataFrame, rentals: DataFrame, electricity_rate: float, water_rate: float) -> DataFrame:
    prev = intake.previous_readings(among, targets).where(F.col("previous_reading_number").isNotNull())
    priced = prev.select(
        "reading_number", *ROOM, "recorded_time", "previous_reading_number",
        (F.col("electricity_units") - F.col("prev_electricity")).cast("int").alias("electricity_delta"),
        (F.col("water_units") - F.col("prev_water")).cast("int").alias("water_delta"))
    priced = priced.withColumn("charge", (
        F.col("electricity_delta").cast("decimal(19,4)") * F.lit(electricity_rate).cast("decimal(19,4)")
        + F.col("water_delta").cast("decimal(19,4)") * F.lit(water_rate).cast("decimal(19,4)"))
        .cast("decimal(38,4)"))
    bill = earliest_covering_bill(priced, "reading_number", model.periods(rentals), ROOM,
                                  F.col("recorded_time"))
    return priced.join(bill.select("reading_number", "billing_number"), "reading_number", "left")


def _neighbours(fresh: DataFrame, last: DataFrame | None, stored: Callable[[], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The readings that ``fresh`` ones give a new price, and those readings with the one before them in each room.

    ``last`` has the latest reading of each room known before. A room whose new readings all follow it needs no other;
    only rooms with a late reading are looked up in the ``stored`` readings, from that reading on.
    """
    if last is None:
        return fresh, fresh
    reading = F.struct("recorded_time", "reading_number", "electricity_units", "water_units")
    since = fresh.groupBy(*ROOM).agg(F.min("recorded_time").alias("since"))
    rooms = store_reliably(since.join(last, ROOM, "left"), "touched_rooms")
    behind = F.coalesce(F.col("last.recorded_time") >= F.col("since"), F.lit(False))
    late = rooms.where(behind).select(*ROOM, "since")
    before = rooms.where(~behind & F.col("last").isNotNull()).select(*ROOM, "last.*")
    if late.isEmpty():
        return fresh, fresh.unionByName(before)
    history = _metered(stored()).join(late, ROOM)
    later = history.where(F.col("recorded_time") >= F.col("since")).drop("since")
    anchor = history.where(F.col("recorded_time") < F.col("since")).groupBy(*ROOM).agg(F.max(reading).alias("last"))
    targets = fresh.join(late, ROOM, "left_anti").unionByName(later)
    return targets, targets.unionByName(before).unionByName(anchor.select(*ROOM, "last.*"))


def utility_billing_stream(spark: SparkSession, source: str, like: str, rentals: DataFrame,
                           checkpoint: str, out: str, electricity_rate: float = 8.0,
                           water_rate: float = 22.0, bills: DataFrame | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Price meter readings as they stream in, late and re-sent ones included.

    A state table holds each room's latest reading, so readings that arrive in order are priced without
    their room's history. A late reading re-prices only the readings after it, found in the stored readings, which
    are partitioned by a hash bucket of the room. Results are per-batch folders; the latest batch that priced
    a reading holds its current row.

    When ``bills`` is given, each charged reading gets a Pending 'Utility Cost for Room <label>' line
    (``current_lines``). A line keeps its number for good: where a late reading changes the charge, the line gets
    a new amount.
    """
    def before(table: str, batch_id: int, buckets: list[int], like: DataFrame) -> DataFrame | None:
        kept = _bucketed(spark, f"{out}/{table}", like)
        return None if kept is None else kept.where((F.col("batch") < batch_id) & F.col("room_bucket").isin(buckets)).drop("batch")

    def store(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Rows of one bucket, or one busy room, are written by several tasks."""
        held = rows.withColumn("room_bucket", _room_bucket())
        (held.repartition("room_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.mode("overwrite").partitionBy("room_bucket")
         .parquet(f"{out}/{table}/batch={batch_id}"))
        return spark.read.schema(held.schema).parquet(f"{out}/{table}/batch={batch_id}").select(*rows.columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sent = batch.dropDuplicates(["reading_number"]).withColumn("room_bucket", _room_bucket())
        buckets = [r[0] for r in sent.select("room_bucket").distinct().collect()]
        seen = before("readings", batch_id, buckets, batch)
        if seen is not None:
            sent = sent.join(seen.select("room_bucket", "reading_number"), ["room_bucket", "reading_number"], "left_anti")
        fresh = _metered(store(sent.drop("room_bucket"), "readings", batch_id))
        reading = F.struct("recorded_time", "reading_number", "electricity_units", "water_units")
        last = fresh.groupBy(*ROOM).agg(F.max(reading).alias("last"))
        latest = before("latest", batch_id, buckets, last)
        if latest is not None:
            latest = latest.groupBy(*ROOM).agg(F.max("last").alias("last"))
        targets, among = _neighbours(fresh, latest, lambda: fresh.unionByName(seen.select(fresh.columns)))
        charges = store(_priced(targets, among, rentals, electricity_rate, water_rate), "priced", batch_id)
        if bills is not None:
            issued = before("bill_lines", batch_id, buckets, charge_lines(charges, bills))
            store(charge_lines(charges, bills, issued), "bill_lines", batch_id)
        store(last, "latest", batch_id)

    writer = table_stream(spark, source, like, files_per_batch).writeStream.foreachBatch(handle)
    _run(writer, checkpoint)
    charges = price_readings(spark.read.parquet(like).limit(0), rentals).select(*CHARGE_COLUMNS)
    return _newest(spark, f"{out}/priced", charges)


def _bucketed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """All batches of a table stored by room bucket. Its columns are those of ``like``, as batches without rows write no file."""
    schema = StructType([*like.schema, StructField("room_bucket", IntegerType()), StructField("batch", IntegerType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def _newest(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The row of every reading from the latest batch that wrote one."""
    rows = _bucketed(spark, path, like)
    if rows is None:
        return like
    newest = rows.groupBy("reading_number").agg(F.max_by(F.struct(*like.columns), "batch").alias("row"))
    return newest.select("row.*")


def current_lines(spark: SparkSession, out: str, bills: DataFrame) -> DataFrame:
    """The bill lines of all charges of a ``utility_billing_stream`` over ``bills``, with their current amounts."""
    none = spark.createDataFrame([], "reading_number long, branch_number long, room_number int, recorded_time timestamp_ntz, billing_number long, charge decimal(38,4)")
    return _newest(spark, f"{out}/bill_lines", charge_lines(none, bills)).drop("reading_number", *ROOM)


def charge_lines(charges: DataFrame, bills: DataFrame, issued: DataFrame | None = None) -> DataFrame:
    """Pending 'Utility Cost for Room <label>' lines for billed charges, with their reading and room.

    A reading that has a line among the ``issued`` ones keeps its number. New lines are numbered per bill after its highest
    line, stored or issued, by (recorded_time, reading_number).
    """
    billed, held = charges.where(F.col("billing_number").isNotNull()), bills.select("billing_number", F.transform("lines", lambda x: F.struct(x["line_number"])).alias("lines"))
    known = None
    if issued is not None:
        numbers = issued.groupBy("reading_number").agg(F.max("line_number").alias("line_number"))
        known = billed.join(numbers, "reading_number")
        billed = billed.join(numbers, "reading_number", "left_anti")
        held = held.unionByName(issued.select("billing_number", F.array(F.struct("line_number")).alias("lines")))
    lines = number_lines(billed, held, [F.col("recorded_time"), F.col("reading_number")]).select(*charges.columns, "line_number")
    lines = lines if known is None else lines.unionByName(known)
    name = F.concat(F.lit("Utility Cost for Room "), room_label("branch_number", "room_number"))
    return intake._pending_line(lines, name, F.col("charge"), F.col("recorded_time"), line_number=F.col("line_number"), also=["reading_number", *ROOM])
