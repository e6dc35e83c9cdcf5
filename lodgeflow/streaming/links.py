"""Utility costs linked to the meter readings they were priced from, as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.streaming.jobs import FILES_PER_BATCH, _run, table_stream

LINK = "utility_cost_number long, reading_number long"


def link_costs_stream(spark: SparkSession, costs: str, readings: str, checkpoint: str, out: str,
                      delay: str = "60 days", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """All links (utility_cost_number, reading_number) of the costs and readings that have arrived.

    Both tables hold ``reading_number`` and the reading's ``recorded_time``. Either side may come first. What waits for its
    partner is forgotten once both streams are ``delay`` past its time, which bounds the state. A reading
    sent again within that time links once.
    """
    def arriving(source: str, number: str, *columns: str) -> DataFrame:
        stream = table_stream(spark, source, source, files_per_batch).withColumn("at", F.col("recorded_time").cast("timestamp"))
        return stream.withWatermark("at", delay).dropDuplicatesWithinWatermark([number]).select("at", *columns)

    pairs = arriving(costs, "utility_cost_number", "utility_cost_number", "reading_number").join(
        arriving(readings, "reading_number", "reading_number"), ["reading_number", "at"])
    _run(pairs.select("utility_cost_number", "reading_number").writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.schema(LINK).parquet(out)
