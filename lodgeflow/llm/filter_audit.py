"""How quality filters interact: what each removes at each place of every order in which they could run.

Four filters judge a text alone; the fifth removes copies of a text that a document with a smaller id holds. All
files of a document table are read as a stream of micro-batches. A stored journal, keyed by text, remembers the
smallest id seen for each text. When a smaller one arrives, the document counted as the original before is
taken back and counted as a copy. The journal's entries add up to the right counts after every batch.
A stopped run goes on from its checkpoint, and a batch that is repeated replaces its own entries.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.session import run_folder
from lodgeflow.sources.store import write_batch

FILTERS = "ABCDE"
#: Filter E's bit in a set of failed filters; the others are worked out from a text alone.
COPY = 1 << 4
GROUP = ["part", "good", "toxic", "failed"]
#: Micro-batches that a table is read in. More of them mean less work lost by a stop, fewer mean less overhead.
BATCHES = 4


def failed_filters(text: Column) -> Column:
    """The filters that a text fails on its own, as a sum of bits: A (1) under 200 words, B (2) under half of the words
    distinct, C (4) over 2 % capitals, D (8) any of `#$%&*|`."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, ascii_uppercase, ""))
    fails = [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words), 100 * capitals > 2 * F.char_length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _entries(arrived: DataFrame, originals: DataFrame) -> DataFrame:
    """What a batch of judged documents changes, given each text's documents that counted as `originals` so far.

    An entry adds `alone` documents to those that fail only `failed`, and `copies` to those that are copies too. Its `held`
    documents, all with its `id`, now count as the text's originals.
    """
    text = ["digest", *GROUP]
    # Copies are summed up before their text's rows meet, so a text with very many of them is a few rows.
    rows = arrived.groupBy(*text, "id").agg(F.count("*").alias("n"))
    known = F.col("id").isNotNull()
    groups = rows.groupBy(*text).agg(
        F.min(F.when(known, F.struct("id", "n"))).alias("first"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unknown")
    )
    before = originals.select(*text, F.struct("id", F.col("held").alias("n")).alias("first"), F.col("held").alias("n"), F.lit(0).cast("long").alias("unknown"), F.lit(True).alias("before"))
    own = Window.partitionBy("digest")
    both = groups.withColumn("before", F.lit(False)).unionByName(before).withColumns(
        {"smallest": F.min("first.id").over(own), "smallest_before": F.min(F.when(F.col("before"), F.col("first.id"))).over(own)}
    )
    earlier, original = F.col("before"), F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    # Of the earlier originals, those count as copies from now on whose text came with a smaller id.
    return both.where("not before or (first.id = smallest_before and smallest < smallest_before)").select(
        *text,
        F.col("first.id").alias("id"),
        F.when(earlier, -F.col("n")).otherwise(original + F.col("unknown")).alias("alone"),
        F.when(earlier, F.col("n")).otherwise(F.col("n") - original).alias("copies"),
        F.when(earlier, 0).otherwise(original).alias("held"),
    )


def count_failures(spark: SparkSession, documents: str, labels: DataFrame, folder: str, batches: int = BATCHES) -> DataFrame:
    """Documents per source (`part`), label (`good`, `toxic`) and set of failed filters (`failed`), as `n`.

    `documents` is the path of a Parquet table with `doc_id`, `text` and `source`, `folder` holds the run's state: called
    again with it, the run goes on where it stopped and also reads files added since. A null text counts
    as empty and a null source as an empty string. Documents with equal ids are no copies of each other, and
    one without an id is never a copy, nor has copies. A document is good or toxic if any of its labels says so.
    """
    table = spark.read.parquet(documents)
    per_batch = -(-len(table.inputFiles()) // batches) or 1
    parent, name = documents.rstrip("/").rsplit("/", 1)
    pattern = f"{parent}/{{{name}}}"  # a stream reads a table that is a single file only through a pattern
    arriving = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", per_batch).parquet(pattern)
    text = F.coalesce("text", F.lit(""))
    judged = arriving.select(
        F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), failed_filters(text).alias("failed")
    )
    told = labels.groupBy(F.col("doc_id").alias("id")).agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(told, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    journal = f"{folder}/journal"

    def take_in(batch: DataFrame, number: int) -> None:
        nothing = batch.limit(0).withColumn("held", F.lit(0).cast("long"))
        earlier = batch.sparkSession.read.parquet(journal).where((F.col("batch") < number) & (F.col("held") > 0)).drop("batch") if number else nothing
        write_batch(_entries(batch, earlier), journal, number)

    writer = marked.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    counts = spark.read.parquet(journal).groupBy(*GROUP).agg(F.sum("alone").alias("alone"), F.sum("copies").alias("copies"))
    both = F.array(F.struct("failed", F.col("alone").alias("n")), F.struct((F.col("failed") + COPY).alias("failed"), F.col("copies").alias("n")))
    return counts.select("part", "good", "toxic", F.inline(both)).where("n > 0")


def interactions(counts: DataFrame) -> DataFrame:
    """For each source, each of the 120 orders and each step: what is `kept` after it and `removed` by it, and the rest
    of what its filter does there. Sources without documents give no rows.
    """
    steps = [(order, i + 1, sum(1 << FILTERS.index(f) for f in order[:i]), 1 << FILTERS.index(order[i])) for order in map("".join, permutations(FILTERS)) for i in range(len(FILTERS))]
    places = sorted({(earlier, own) for _, _, earlier, own in steps})
    each = counts.withColumn("place", F.explode(F.array(*[F.struct(F.lit(e).alias("earlier"), F.lit(o).alias("own")) for e, o in places])))
    failed, earlier, own = F.col("failed"), F.col("place.earlier"), F.col("place.own")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) != 0

    def number(condition: Column, of: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, of).otherwise(0))

    summed = each.groupBy("part", earlier.alias("earlier"), own.alias("own")).agg(
        number(~fails & ~gone).alias("kept"),
        number(fails & ~gone).alias("removed"),
        number(fails & gone).alias("redundant"),
        number(failed == own).alias("unique_fails"),
        number(fails & ~gone & F.col("good")).alias("good_lost"),
        number(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the 120 orders.
        number(fails, F.col("n") * F.expr("120 div bit_count(failed)")).alias("shapley"),
    )
    ordered = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier int, own int")
    return summed.join(F.broadcast(ordered), ["earlier", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def interaction_report(spark: SparkSession, documents: str, labels: DataFrame) -> DataFrame:
    """`interactions` of a whole document table, read in a run of its own."""
    return interactions(count_failures(spark, documents, labels, run_folder(spark, "filter_audit")))
