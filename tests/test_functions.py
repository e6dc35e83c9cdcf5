"""Scalar rules on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from lodgeflow.functions import (age_at, day_boundaries, full_name, hour_boundaries,
                                 minute_boundaries, month_boundaries, room_floor, room_label,
                                 sunday_week, ts)


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr).collect()]


def test_age_on_leap_birthday(spark):
    got = one(spark, age_at("b", "t"), "b date, t timestamp_ntz",
              (dt.date(2000, 2, 29), dt.datetime(2021, 2, 28, 23, 0)),
              (dt.date(2000, 2, 29), dt.datetime(2021, 3, 1, 0, 0)),
              (None, dt.datetime(2021, 3, 1)))
    assert got == [20, 21, None]


def test_full_name_nulls_and_middle(spark):
    got = one(spark, full_name("a", "m", "b"), "a string, m string, b string",
              ("A", None, "B"), ("A", "M", "B"), ("A", "M", None), (None, None, "B"), (" A", None, "B "))
    assert got == ["A B", "A M B", None, None, " A B "]


def test_room_label_and_floor(spark):
    df = spark.createDataFrame([(10, 306), (3, 1101), (31, 101)], "b long, r int")
    rows = df.select(room_label("b", "r"), room_floor("r")).collect()
    assert [tuple(r) for r in rows] == [("10306", 3), ("31101", 1), ("31101", 1)]


def test_sunday_week(spark):
    got = one(spark, sunday_week("t"), "t timestamp_ntz",
              (dt.datetime(2019, 1, 5),), (dt.datetime(2019, 1, 6),),
              (dt.datetime(2019, 4, 7),), (dt.datetime(2019, 12, 31, 23, 59),),
              (dt.datetime(2022, 1, 1),), (dt.datetime(2022, 1, 2),))
    assert got == [1, 2, 15, 53, 1, 2]


def test_boundaries(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    rows = [(dt.datetime(2020, 1, 31, 10, 59), dt.datetime(2020, 2, 1, 11, 1))]
    df = spark.createDataFrame(rows, schema)
    r = df.select(hour_boundaries("a", "b"), month_boundaries("a", "b"),
                  day_boundaries("a", "b"), minute_boundaries("a", "b")).first()
    assert tuple(r) == (25, 1, 1, 24 * 60 + 2)
    short = spark.createDataFrame([(dt.datetime(2020, 1, 1, 10, 59, 59), dt.datetime(2020, 1, 1, 11, 0, 1))],
                                  schema)
    assert short.select(hour_boundaries("a", "b"), minute_boundaries("a", "b")).first() == (1, 1)


def test_ts_literal_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        v = spark.range(1).select(ts("2026-06-15 12:00:00").alias("t")).first()[0]
        assert v == dt.datetime(2026, 6, 15, 12, 0)
        assert dict(spark.range(1).select(ts("2026-06-15 12:00:00").alias("t")).dtypes)["t"] == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_boundaries_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 1, 30), dt.datetime(2021, 3, 14, 3, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(hour_boundaries("a", "b")).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert F is not None
