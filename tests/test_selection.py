"""Selection without ordering, checks during a write, and dumps whose files differ."""

import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.selection import nth_smallest
from lodgeflow.sources.csv_dump import read_csv_dump
from lodgeflow.sources.store import write_checked


def test_nth_smallest_of_hashes(spark):
    texts = sorted(hashlib.md5(str(i).encode()).hexdigest() for i in range(5000)) + ["fff"] * 3
    texts.sort()
    frame = spark.createDataFrame([(t,) for t in texts], "h string")
    for n in (1, 2, 1234, 4999, 5003):
        assert nth_smallest(frame, "h", n) == texts[n - 1]
    assert nth_smallest(frame, "h", 0) is None


def test_rules_are_counted_while_a_table_is_written(spark, tmp_path):
    rows = spark.range(100).select("id", F.when(F.col("id") % 10 > 0, F.col("id")).alias("maybe"))
    broken = write_checked(rows, str(tmp_path / "t"), {"filled": F.col("maybe").isNotNull(), "small": F.col("maybe") < 90})
    assert broken == {"filled": 10, "small": 19} and spark.read.parquet(str(tmp_path / "t")).count() == 100


def test_dump_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "1.csv").write_text("First,last\nAda,King\n")
    (tmp_path / "2.csv").write_text("last,first\nHopper,\"Grace \"\"G\"\" B\"\n")
    schema = T.StructType([T.StructField("first", T.StringType()), T.StructField("last", T.StringType())])
    assert {tuple(r) for r in read_csv_dump(spark, str(tmp_path), schema).collect()} == {("Ada", "King"), ("Grace \"G\" B", "Hopper")}
