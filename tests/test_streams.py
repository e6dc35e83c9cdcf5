"""Streams over several files equal the batch jobs, and restarts count nothing twice."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeflow.streaming import jobs as streams
from tests.oracle import compare_frames


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, in ``order``, so a stream sees several batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def test_stock_on_hand_stream_matches_batch_and_survives_restart(spark, odd_dir, tmp_path):
    like = f"{odd_dir}/stock_entries.parquet"
    entries = spark.read.parquet(like)
    src = tmp_path / "src"
    source = _split(entries, str(src), 3, ["entry_number"])
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    got = streams.stock_on_hand_stream(spark, source, like, ckpt, out, files_per_batch=1)
    want = streams._with_on_hand(streams.on_hand_state(entries))
    compare_frames(got, want)
    # Re-sent copies arrive after a restart: nothing may be counted twice.
    entries.orderBy("entry_number").limit(50).coalesce(1).write.parquet(f"{src}/part9")
    again = streams.stock_on_hand_stream(spark, source, like, ckpt, out, files_per_batch=1)
    compare_frames(again, want)


def test_rental_period_stream_matches_batch_and_numbers_bills_once(spark, small_dir, tmp_path):
    like = f"{small_dir}/rentals.parquet"
    rentals = spark.read.parquet(like)
    staff = spark.read.parquet(f"{small_dir}/staff.parquet")
    bills = spark.read.parquet(f"{small_dir}/bills.parquet")
    source = _split(rentals, str(tmp_path / "src"), 4, ["start_time", "rental_number"])
    got = streams.rental_period_stream(spark, source, like, staff, bills, str(tmp_path / "ckpt"),
                                       str(tmp_path / "out"), files_per_batch=1)
    compare_frames(got, streams.rental_periods_batch(rentals, staff).select(*got.columns))
    numbered = spark.read.option("basePath", str(tmp_path / "out/periods")).parquet(str(tmp_path / "out/periods/batch=*"))
    ids = [r[0] for r in numbered.where("accepted").select("billing_number").collect()]
    top = bills.agg(F.max("billing_number")).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_utility_stream_with_late_readings_matches_batch(spark, odd_dir, tmp_path):
    like = f"{odd_dir}/meter_readings.parquet"
    readings = spark.read.parquet(like)
    rentals = spark.read.parquet(f"{odd_dir}/rentals.parquet")
    source = _split(readings, str(tmp_path / "src"), 3, ["received_time", "reading_number"])
    got = streams.utility_billing_stream(spark, source, like, rentals, str(tmp_path / "ckpt"),
                                         str(tmp_path / "out"), files_per_batch=1)
    compare_frames(got, streams.price_readings(readings, rentals).select(*got.columns))
    # A batch of nothing but re-sent readings changes nothing, and the stream goes on after it.
    for i, n in ((8, 20), (9, 30)):
        readings.orderBy("reading_number").limit(n).coalesce(1).write.parquet(str(tmp_path / f"src/part{i}"))
        again = streams.utility_billing_stream(spark, source, like, rentals, str(tmp_path / "ckpt"),
                                               str(tmp_path / "out"), files_per_batch=1)
        compare_frames(again, got)


def test_rental_period_stream_continues_numbering_after_restart(spark, small_dir, tmp_path):
    like = f"{small_dir}/rentals.parquet"
    rentals = spark.read.parquet(like)
    staff = spark.read.parquet(f"{small_dir}/staff.parquet")
    bills = spark.read.parquet(f"{small_dir}/bills.parquet")
    src, ckpt, out = tmp_path / "src", str(tmp_path / "ckpt"), str(tmp_path / "out")
    source = _split(rentals, str(src), 2, ["rental_number"])
    streams.rental_period_stream(spark, source, like, staff, bills, ckpt, out, files_per_batch=1)
    # Rentals made up for this test arrive after the restart, under new numbers.
    top = rentals.agg(F.max("rental_number")).first()[0]
    rentals.limit(5).withColumn("rental_number", F.col("rental_number") + top) \
        .coalesce(1).write.parquet(f"{src}/part9")
    got = streams.rental_period_stream(spark, source, like, staff, bills, ckpt, out, files_per_batch=1)
    assert got.count() == rentals.count() + 5
    numbered = spark.read.option("basePath", f"{out}/periods").parquet(f"{out}/periods/batch=*")
    ids = [r[0] for r in numbered.where("accepted").select("billing_number").collect()]
    first = bills.agg(F.max("billing_number")).first()[0] + 1
    assert sorted(ids) == list(range(first, first + len(ids)))


def test_a_late_reading_changes_amounts_but_no_line_numbers(spark, odd_dir, tmp_path):
    like, out = f"{odd_dir}/meter_readings.parquet", str(tmp_path / "out")
    readings, rentals, bills = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("meter_readings", "rentals", "bills"))
    held_back = F.col("reading_number") % 7 == 0
    source = _split(readings.where(~held_back), str(tmp_path / "src"), 2, ["recorded_time", "reading_number"])

    def run():
        got = streams.utility_billing_stream(spark, source, like, rentals, str(tmp_path / "ckpt"), out, bills=bills, files_per_batch=1)
        lines = spark.read.parquet(f"{out}/bill_lines").groupBy("reading_number").agg(F.collect_set("line_number").alias("n"), F.max_by("amount", "batch").alias("amount"))
        return got, {r["reading_number"]: (r["n"], r["amount"]) for r in lines.collect()}

    first = run()[1]
    readings.where(held_back).coalesce(1).write.parquet(str(tmp_path / "src/part9"))
    got, second = run()
    compare_frames(got, streams.price_readings(readings, rentals).select(*got.columns))
    assert {k: v[0] for k, v in first.items()} == {k: second[k][0] for k in first} and all(len(v[0]) == 1 for v in second.values())
    assert any(first[k][1] != second[k][1] for k in first)
    lines = streams.current_lines(spark, out, bills)
    assert lines.count() == lines.select("billing_number", "line_number").distinct().count() == got.where("billing_number is not null").count()
    old = bills.select("billing_number", F.explode("lines.line_number").alias("line_number"))
    assert lines.join(old, ["billing_number", "line_number"]).count() == 0


def test_readings_in_order_are_priced_without_their_history(spark):
    fresh = spark.sql("SELECT 2L AS reading_number, timestamp_ntz'2024-02-01' AS recorded_time, 9 AS electricity_units, 9 AS water_units, 1L AS branch_number, 1 AS room_number")
    last = spark.sql("SELECT 1L AS branch_number, 1 AS room_number, struct(timestamp_ntz'2024-01-01' AS recorded_time, 1L AS reading_number, 5 AS electricity_units, 5 AS water_units) AS last")

    def never():
        raise AssertionError("the stored readings were read")

    targets, among = streams._neighbours(fresh, last, never)
    assert targets.count() == 1 and sorted(r["reading_number"] for r in among.collect()) == [1, 2]


def test_costs_and_readings_match_in_any_order_of_arrival(spark, small_dir, tmp_path):
    from lodgeflow.streaming.links import link_costs_stream

    readings = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    costs = readings.dropDuplicates(["reading_number"]).select((F.col("reading_number") + 1000).alias("utility_cost_number"), "reading_number", "recorded_time")
    paths = {"costs": str(tmp_path / "costs"), "readings": str(tmp_path / "readings")}
    for part in (0, 1, 2):  # a third arrives together, a third each way round
        for name, rows, turn in (("costs", costs, part), ("readings", readings, (part * 2) % 3)):
            rows.where(F.col("reading_number") % 3 == turn).coalesce(1).write.mode("append").parquet(paths[name])
        got = link_costs_stream(spark, paths["costs"], paths["readings"], str(tmp_path / "ckpt"), str(tmp_path / "out"), delay="4000 days")
    compare_frames(got, costs.select("utility_cost_number", "reading_number"))
