"""The previous row in order within a group, without gathering a group into one task.

A window ``lag`` partitioned by the group puts a whole group in one task, so
one busy group (a room with a third of all readings) becomes one long task.
Here the rows are range-partitioned on (group, order), so a big group spreads
over many consecutive partitions; ``lag`` runs inside each partition, and the
first row of a group in a partition takes the last row of that group from
the nearest earlier partition. That repair table holds one row per
(partition, group) present, a size bounded by the partition count times the
groups per partition, and it is joined back by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably


def previous_in_order(df: DataFrame, group: list[str], order: str, carry: list[str],
                      prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row just before in
    ``order`` within the same ``group`` (null for a group's first row).

    Rows must be unique per (group, order). The partitioned rows are stored once, so both
    readings below see the same partitions.
    """
    ranged = store_reliably(df.repartitionByRange(*group, order)
                            .withColumn("_lag_part", F.spark_partition_id()), "ordered")
    w = Window.partitionBy("_lag_part", *group).orderBy(order)
    local = ranged.select(
        "*", F.row_number().over(w).alias("_lag_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    tails = (ranged.groupBy("_lag_part", *group)
             .agg(F.max(F.struct(order, *carry)).alias("_lag_tail")))
    carried = tails.select(
        "_lag_part", *group,
        F.lag("_lag_tail").over(Window.partitionBy(*group).orderBy("_lag_part")).alias("_lag_before"))
    joined = local.join(carried, ["_lag_part", *group], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_lag_rn") == 1, F.col("_lag_before")[c]).otherwise(F.col(f"_lag_{c}"))
          .alias(f"{prefix}{c}") for c in carry])
