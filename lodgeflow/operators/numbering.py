"""Dense 1-based numbering of rows by a unique key, without a global window.

A global ``row_number()`` moves every row to one task. Instead the keys are
range-partitioned, numbered within each partition, and shifted by the running
count of the partitions before them. The table of per-partition counts has one
row per shuffle partition, so broadcasting it is bounded by the partition
count, not by the data. The numbered keys are stored once before they are counted:
range partitioning samples its bounds, and two readings of it need not agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably


def position_by(df: DataFrame, key: str | list[str], out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based position of each row when ``df`` is ordered by unique ``key``
    (one column, or several compared in order)."""
    if isinstance(key, (list, tuple)):
        df = df.withColumn("_pos_composite", F.struct(*key))
        ranked = position_by(df, "_pos_composite", out)
        return ranked.drop("_pos_composite")
    keys = (df.select(F.col(key).alias("_pos_key"))
            .repartitionByRange("_pos_key")
            .withColumn("_pos_part", F.spark_partition_id()))
    local = store_reliably(keys.withColumn(
        "_pos_local", F.row_number().over(Window.partitionBy("_pos_part").orderBy("_pos_key"))), "positions")
    counts = local.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = counts.select(
        "_pos_part",
        (F.sum("_pos_n").over(Window.orderBy("_pos_part")) - F.col("_pos_n")).alias("_pos_before"))
    positions = (local.join(F.broadcast(offsets), "_pos_part")
                 .select("_pos_key", (F.col("_pos_before") + F.col("_pos_local")).alias(out)))
    return (df.join(positions, df[key] == positions["_pos_key"], "left")
            .drop("_pos_key"))


def next_ids(df: DataFrame, key: str, base_max: Column, out: str) -> DataFrame:
    """Number accepted requests after an existing table: ``base_max`` + position by ``key``.

    ``base_max`` is a scalar Column (typically ``table.agg(max(..)).scalar()``);
    an empty table counts as 0, so ids start at 1.
    """
    ranked = position_by(df, key, "_next_pos")
    return (ranked.withColumn(out, (F.coalesce(base_max, F.lit(0)) + F.col("_next_pos")).cast("long"))
            .drop("_next_pos"))


def max_of(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the largest ``column`` in ``df`` (0 when empty)."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0))

