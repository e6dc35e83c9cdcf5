"""What an intake run has decided, kept so that a retry after a stop decides nothing anew.

While a run is active, each judged or numbered batch is stored under the run's name, and new ids come
from blocks that the run reserves. A retry reads the stored batches and its own blocks back, whatever others
have added to the tables meanwhile. Other runs number their rows after the reserved blocks, also
where the rows that will fill a block are not stored yet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from lodgeflow.session import store_reliably
from lodgeflow.sources.store import path_exists

_active: ContextVar[IntakeRun | None] = ContextVar("intake_run", default=None)
BLOCK = "run string, first long, ids long"


class IntakeRun:
    """One run of one job. ``root`` is shared by all runs that add to the same tables."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root, name
        self.steps = 0

    def kept(self, df: DataFrame, step: str) -> DataFrame:
        """``df`` as this run stored it first. Steps are told apart by their order, which a job never changes."""
        self.steps += 1
        path = f"{self.root}/_runs/{self.name}/{self.steps}-{step}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def reserve(self, sequence: str, ids: int, highest: Column) -> int:
        """The number before this run's block of ``ids`` new ids.

        The first block ever follows ``highest``, the largest id in the table; every other block follows
        the one before it, so the table is not read again. All ids of a sequence must come from here from then on.
        """
        folder = f"{self.root}/_ids/{sequence}"
        while True:
            blocks = self.spark.read.schema(BLOCK).json(f"{folder}/*.json").collect() if path_exists(self.spark, folder) else []
            own = [b for b in blocks if b["run"] == self.name]
            if own:
                return own[0]["first"]
            first = max(b["first"] + b["ids"] for b in blocks) if blocks else self.spark.range(1).select(highest).first()[0] or 0
            if _write_once(self.spark, f"{folder}/{len(blocks)}.json", json.dumps({"run": self.name, "first": first, "ids": ids})):
                return first


def _write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Whether this call created the file at ``path``; of several at the same time only one does."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    target, draft = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    system = target.getFileSystem(conf)
    stream = system.create(draft)
    stream.write(text.encode())
    stream.close()
    keep_existing = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(system.getUri(), conf).rename(draft, target, keep_existing)
    except Py4JJavaError:
        if not path_exists(spark, path):
            raise
        system.delete(draft, False)
        return False
    return True


@contextmanager
def intake_run(spark: SparkSession, root: str, name: str) -> Iterator[IntakeRun]:
    """Makes the jobs called inside keep their decisions under ``name``."""
    token = _active.set(IntakeRun(spark, root, name))
    try:
        yield _active.get()
    finally:
        _active.reset(token)


def active_run() -> IntakeRun | None:
    return _active.get()


def keep(df: DataFrame, step: str) -> DataFrame:
    """Stores ``df`` for the active run, or in a folder of its own where there is none, and reads it back."""
    run = _active.get()
    return run.kept(df, step) if run else store_reliably(df, step)
