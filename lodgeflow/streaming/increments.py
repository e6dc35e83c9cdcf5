"""Reports kept up to date from new files alone.

What a report needs of a table is folded once per file into partial results, which are stored and add up to those of the
whole table. A refresh reads only files added since the last one; a stopped refresh repeats its last batch in
place. Each table row is appended once and never changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.plans import reports
from lodgeflow.sources.store import write_batch
from lodgeflow.streaming.jobs import FILES_PER_BATCH, _batches, _run, table_stream


def fold_new_files(spark: SparkSession, source: str, folder: str, partial: Callable[[DataFrame], DataFrame],
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ``partial`` results of all files matching ``source``, of which only those new to ``folder`` are read."""
    writer = table_stream(spark, source, source, files_per_batch).writeStream.foreachBatch(
        lambda batch, number: write_batch(partial(batch), f"{folder}/partials", number))
    _run(writer, f"{folder}/checkpoint")
    stored = _batches(spark, f"{folder}/partials")
    return partial(spark.read.parquet(source).limit(0)) if stored is None else stored.drop("batch")


def monthly_payments(spark: SparkSession, bills: str, guests: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``reports.monthly_max_payment`` and ``monthly_avg_payment`` of all bills, from the new files of ``bills``."""
    monthly = fold_new_files(spark, bills, f"{folder}/monthly_bills", reports.monthly_by_customer)
    return reports.max_by_nationality(monthly, guests), reports.avg_by_nationality(monthly, guests)


def _charges(bills: DataFrame) -> DataFrame:
    """What each customer was charged per month, whatever the state of the lines; undated lines count when their bill was made."""
    lines = bills.select("customer_num", "created_time", F.explode("lines").alias("l")).where("l.amount is not null")
    at = F.coalesce("l.line_time", "created_time")
    return lines.groupBy("customer_num", F.year(at).alias("year"), F.month(at).alias("month")).agg(F.sum("l.amount").alias("charged"))


def _payers(bills: DataFrame) -> DataFrame:
    """Who gets the credit for a transaction: the customer of the lowest-numbered bill that names it."""
    named = bills.where("transaction_number is not null")
    return named.groupBy("transaction_number").agg(F.min(F.struct("billing_number", "customer_num")).alias("bill"))


def _received(payments: DataFrame) -> DataFrame:
    return payments.where("wage is null").select("transaction_number", "amount", "paid_time")


def account_statements(spark: SparkSession, bills: str, payments: str, folder: str) -> DataFrame:
    """Statement of account per customer and month with a charge or payment: balance brought forward (``opening``),
    ``charged``, ``paid`` and balance owed (``closing``, negative for credit).

    Wages, and payments that no bill names, are left out. Bills and payments may arrive in any order: of both, what
    matching them needs is kept.
    """
    charges = fold_new_files(spark, bills, f"{folder}/charges", _charges)
    payers = fold_new_files(spark, bills, f"{folder}/payers", _payers).groupBy("transaction_number").agg(F.min("bill").alias("bill"))
    received = fold_new_files(spark, payments, f"{folder}/received", _received)
    nothing = F.lit(0).cast("decimal(38,4)")
    paid = received.join(payers, "transaction_number").select(
        "bill.customer_num", F.year("paid_time").alias("year"), F.month("paid_time").alias("month"), nothing.alias("charged"), F.col("amount").cast("decimal(38,4)").alias("paid"))
    moves = charges.select("customer_num", "year", "month", F.col("charged").cast("decimal(38,4)").alias("charged"), nothing.alias("paid")).unionByName(paid)
    months = moves.groupBy("customer_num", "year", "month").agg(*[F.coalesce(F.sum(c), nothing).cast("decimal(38,4)").alias(c) for c in ("charged", "paid")])
    # One row per month and customer, so the window of even the busiest customer is short.
    so_far = Window.partitionBy("customer_num").orderBy("year", "month")
    closing = F.sum(F.col("charged") - F.col("paid")).over(so_far)
    return months.withColumn("closing", closing.cast("decimal(38,4)")).select(
        "customer_num", "year", "month", (F.col("closing") - F.col("charged") + F.col("paid")).cast("decimal(38,4)").alias("opening"), "charged", "paid", "closing")
