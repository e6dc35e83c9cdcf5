"""What was stated about a key, and when it was valid.

Statements may arrive in any order: each holds from its own time until the next one that says something else. All
statements are kept, so a late one changes the history at its own time, and any earlier state can be read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import ts
from lodgeflow.operators.ordering import previous_in_order
from lodgeflow.sources.store import write_batch


def validity(statements: DataFrame, key: str, values: list[str], at: str, number: str) -> DataFrame:
    """One row per change of a key's ``values``: these, the ``number`` of the statement that brought them, ``valid_from``
    and ``valid_to`` (null while still valid, else not included).

    Of a key's statements at the same time that with the highest ``number`` counts. One that repeats the values
    before it changes nothing. Rows with a null key or time are left out. A key with very many
    statements is spread over tasks.
    """
    known = statements.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    counted = known.groupBy(key, F.col(at).alias("valid_from")).agg(F.max(F.struct(number, *values)).alias("said"))
    told = counted.select(key, "valid_from", F.col(f"said.{number}").alias(number), F.struct(*[F.col(f"said.{v}").alias(v) for v in values]).alias("told"), F.lit(True).alias("any"))
    changes = previous_in_order(told, [key], "valid_from", ["told", "any"]).where("prev_any is null or not (told <=> prev_told)").select(key, "valid_from", number, "told")
    # Seen backwards in time, the next change is the one before.
    backwards = changes.withColumn("_back", F.lit("2000-01-01").cast("timestamp_ntz") - F.col("valid_from"))
    ended = previous_in_order(backwards, [key], "_back", ["valid_from"])
    return ended.select(key, *[F.col(f"told.{v}").alias(v) for v in values], "valid_from", F.col("prev_valid_from").alias("valid_to"), number)


def record(statements: DataFrame, folder: str, batch: int, key: str, values: list[str], at: str, number: str) -> DataFrame:
    """Add a batch of statements to the history stored in ``folder`` and return the whole history.

    Only keys that the batch names are worked out anew. A batch repeated under its number replaces itself; later
    batches have higher numbers.
    """
    spark = statements.sparkSession
    write_batch(statements.select(key, *values, at, number), f"{folder}/statements", batch)
    said = spark.read.parquet(f"{folder}/statements").where(F.col("batch") <= batch)
    touched = said.where(F.col("batch") == batch).select(key).distinct()
    write_batch(validity(said.drop("batch").join(touched, key, "left_semi"), key, values, at, number), f"{folder}/history", batch)
    return current_history(spark.read.parquet(f"{folder}/history"), key)


def current_history(stored: DataFrame, key: str) -> DataFrame:
    """Of every key the rows of the latest batch that worked it out."""
    latest = stored.groupBy(key).agg(F.max("batch").alias("batch"))
    return stored.join(latest, [key, "batch"]).drop("batch")


def valid_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The rows of a history that held at ``time``."""
    return history.where((F.col("valid_from") <= ts(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts(time)))).drop("valid_from", "valid_to")
