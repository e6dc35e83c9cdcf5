"""The daily rebuild of all reports from one state of the tables.

A run first notes which files make up each table, so that every report, also one built after
a restart, reads the same rows whatever is appended meanwhile. Each report is stored in a folder of
its own and noted when complete. The last step publishes all of them with one small table.
Nothing is overwritten or removed: what a stopped run left half-written is never noted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.sources.store import path_exists
from lodgeflow.sources.tables import TABLE_NAMES, Tables

NOTE = "report string, path string, rows long"


def _noted(spark: SparkSession, path: str, schema: str) -> list:
    return spark.read.schema(schema).parquet(path).collect() if path_exists(spark, path) else []


def pinned_tables(t: Tables, folder: str) -> Tables:
    """`t` as it was when the run in `folder` first asked."""
    path, schema = f"{folder}/state", "files map<string, array<string>>"
    if not _noted(t.spark, path, schema):
        files = {name: [unquote(f) for f in t.table(name).inputFiles()] for name in TABLE_NAMES}
        t.spark.createDataFrame([(files,)], schema).coalesce(1).write.mode("append").parquet(path)
    files = _noted(t.spark, path, schema)[0]["files"]
    return t.with_tables(**{name: t.spark.read.schema(t.table(name).schema).parquet(*own) for name, own in files.items()})


def refresh_reports(t: Tables, reports: Mapping[str, Callable[[Tables], DataFrame]], folder: str, at_once: int = 4) -> DataFrame:
    """Build and store every report, then publish them together; returns report, path and rows of each.

    Reports do not depend on each other, so `at_once` of them are built at a time: one report's last tasks leave room for
    the next one's. `folder` belongs to one day's run. Called again after a stop, the run goes on with the reports
    that are missing; called after its end, it returns what was published.
    """
    spark, published = t.spark, f"{folder}/published"
    if not _noted(spark, published, NOTE):
        state = pinned_tables(t, folder)
        done = {r["report"]: r for r in _noted(spark, f"{folder}/finished", NOTE)}

        def stored(name: str) -> tuple[str, str, int]:
            path = f"{folder}/reports/{name}/{uuid.uuid4().hex}"
            reports[name](state).write.parquet(path)
            return name, path, spark.read.parquet(path).count()

        failed = None
        with ThreadPoolExecutor(at_once) as pool:
            building = [pool.submit(stored, name) for name in reports if name not in done]
            for built in as_completed(building):  # noted here, one by one, as the notes share a folder
                if built.cancelled():
                    continue
                if built.exception():
                    # Reports that are being built are still finished and noted, so a restart need not repeat them.
                    failed = failed or built.exception()
                    for waiting in building:
                        waiting.cancel()
                    continue
                note = built.result()
                done[note[0]] = note
                spark.createDataFrame([note], NOTE).coalesce(1).write.mode("append").parquet(f"{folder}/finished")
        if failed:
            raise failed
        spark.createDataFrame([tuple(done[name]) for name in reports], NOTE).coalesce(1).write.mode("append").parquet(published)
    return spark.read.schema(NOTE).parquet(published)
