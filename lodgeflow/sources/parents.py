"""Stored parent tables whose rows hold their children in a list: rentals, bills and inspections.

A table is stored in buckets of its key. Merging children rewrites only the buckets that hold a parent with a
new child; the files of all others stay. A child equal in every field to one that its parent already holds
adds nothing, so a merge that was stopped halfway is finished by repeating it. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably

BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")


def store_parents(parents: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> None:
    """Write a new parent table. A bucket should hold some hundred MB: it is what one merged child rewrites."""
    held = parents.withColumn("bucket", _bucket(key, buckets))
    held.repartition(buckets, "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)


def read_parents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


def append_parents(rows: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> None:
    """Add parents whose key is not stored yet. Columns missing in ``rows`` are null, and lists empty."""
    table = read_parents(rows.sparkSession, path)
    known = table.select(key).join(rows.select(key), key, "left_semi")
    fitted = rows.join(known, key, "left_anti").select(*[
        (F.col(f.name) if f.name in rows.columns else F.array() if f.dataType.typeName() == "array" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in table.schema])
    held = store_reliably(fitted, "new_parents").withColumn("bucket", _bucket(key, buckets))
    held.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


def merge_children(batch: DataFrame, key: str, children: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Put a batch of children into their parents' list ``children`` and return, for every parent, its key, the length
    of its list afterwards (``children``) and how many of them the batch ``added``.

    ``batch`` has the parent's ``key`` and the list element's fields, matched by name; missing ones are null. Its order
    does not matter. Children of a parent that is not stored are not merged; their key comes back
    with null ``children``.
    """
    spark = batch.sparkSession
    stored = spark.read.parquet(path)
    element = stored.schema[children].dataType.elementType
    fields = [(F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in element]
    sent = batch.select(key, F.struct(*fields).alias("_child")).distinct().groupBy(key).agg(F.array_sort(F.collect_list("_child")).alias("_sent"))
    sent = store_reliably(sent.withColumn("bucket", _bucket(key, buckets)), "children")

    held = F.coalesce(children, F.array().cast(stored.schema[children].dataType))
    new = F.array_except(F.coalesce("_sent", F.array().cast(stored.schema[children].dataType)), held)
    counted = stored.select(key, children).join(sent.drop("bucket"), key, "left").select(
        key, (F.size(held) + F.size(new)).cast("long").alias("children"), F.size(new).cast("long").alias("added"))
    unknown = sent.join(stored.select(key), key, "left_anti").select(key, F.lit(None).cast("long").alias("children"), F.lit(0).cast("long").alias("added"))
    outcome = store_reliably(counted.unionByName(unknown), "merged")

    touched = [r[0] for r in outcome.where("added > 0").select(_bucket(key, buckets)).distinct().collect()]
    if touched:
        merged = stored.where(F.col("bucket").isin(touched)).join(sent.drop("bucket"), key, "left").withColumn(children, F.concat(held, new))
        (merged.select(stored.columns).repartition(len(touched), "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
    return outcome
