"""Point-in-interval lookups that keep an equality key.

A plain equi-join on (room) or (customer) with a ``between`` residual compares
every point of a key with every interval of that key; for a busy key (one
customer books 2% of all stays) that is quadratic. Intervals are therefore
exploded into the calendar months they touch, and points join on
(keys, month) with the residual. Each point meets only the intervals alive in
its month, and each (point, interval) pair meets once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def covering(points: DataFrame, intervals: DataFrame, keys: list[str], at: Column,
             start: Column, end: Column) -> DataFrame:
    """Join each point to every interval of the same keys with ``start <= at <= end``.

    ``at`` is a Column of ``points``; ``start`` and ``end`` are Columns of
    ``intervals`` (dates or timestamps, compared as given). Intervals with a
    null end or an end before the start cover nothing.
    """
    iv = (intervals
          .withColumn("_iv_start", start).withColumn("_iv_end", end)
          .where(F.col("_iv_end").isNotNull() & F.col("_iv_start").isNotNull()
                 & (F.col("_iv_end") >= F.col("_iv_start")))
          .withColumn("_bucket", F.explode(F.sequence(_month(F.col("_iv_start")),
                                                      _month(F.col("_iv_end")),
                                                      F.expr("INTERVAL 1 MONTH")))))
    pt = points.withColumn("_pt_at", at).withColumn("_bucket", _month(F.col("_pt_at")))
    joined = pt.join(iv, [*keys, "_bucket"], "inner").where(
        (F.col("_iv_start") <= F.col("_pt_at")) & (F.col("_pt_at") <= F.col("_iv_end")))
    return joined.drop("_bucket", "_pt_at", "_iv_start", "_iv_end")


def earliest_covering_bill(points: DataFrame, point_key: str, periods: DataFrame,
                           keys: list[str], at: Column, narrow: bool = False) -> DataFrame:
    """Per point, the bill of the earliest-starting covering period (ties: lower bill).

    ``periods`` needs start_time, end_time and billing_number plus ``keys``.
    Returns ``point_key``, billing_number and period_start for points with a
    covering period. The pick is a grouped ``min`` of a struct, so it combines
    map-side. ``narrow`` first keeps only periods whose keys occur among the
    points - worth it for a small batch of points against the whole history,
    since the semi-join is broadcast from the points side.
    """
    if narrow:
        periods = periods.join(points.select(*keys).distinct(), keys, "left_semi")
    pr = periods.select(*keys, F.col("start_time").alias("_p_start"),
                        F.col("end_time").alias("_p_end"),
                        F.col("billing_number").alias("_p_bill"))
    pts = points.select(point_key, *keys, at.alias("_p_at"))
    hits = covering(pts, pr, keys, F.col("_p_at"), F.col("_p_start"), F.col("_p_end"))
    best = hits.groupBy(point_key).agg(F.min(F.struct("_p_start", "_p_bill")).alias("_best"))
    return best.select(point_key, F.col("_best._p_bill").alias("billing_number"),
                       F.col("_best._p_start").alias("period_start"))
