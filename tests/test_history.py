"""Histories with validity times: the same however late statements arrive."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.operators.history import record, valid_at, validity
from tests.oracle import compare_frames

ASK = ("customer_num", ["booking_contact"], "created_time", "reservation_number")


def test_late_statements_correct_the_stored_history(spark, odd_dir, tmp_path):
    said = spark.read.parquet(f"{odd_dir}/reservations.parquet").where("customer_num is not null").withColumn("booking_contact", F.trim("booking_contact"))
    newest_first = F.when(F.col("created_time") >= F.lit("2024-06-01").cast("timestamp_ntz"), 0).otherwise(1 + F.col("reservation_number") % 2)
    for batch in (0, 1, 1, 2):  # the second is repeated
        got = record(said.where(newest_first == batch), str(tmp_path), batch, *ASK)
    compare_frames(got, jobs.contact_history(spark, odd_dir))


def test_every_earlier_state_can_be_read_back(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.randint(1, 4), rng.choice("ab") if rng.random() < 0.9 else None, start + dt.timedelta(hours=rng.randint(0, 60)), i) for i in range(150)]
    history = validity(spark.createDataFrame(rows, "k long, v string, at timestamp_ntz, n long"), "k", ["v"], "at", "n").cache()
    for hour in (-1, 0, 7, 30, 60, 99):
        time = start + dt.timedelta(hours=hour)
        want = {}
        for k, v, at, n in sorted(rows, key=lambda r: (r[2], r[3])):
            if at <= time:
                want[k] = v
        assert {r["k"]: r["v"] for r in valid_at(history, time).collect()} == want
