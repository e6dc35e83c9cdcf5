"""Writing tables: every write goes to a new location, never over a table being read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it as stored.

    Fails if ``path`` exists, so a job can never overwrite its own input.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``path`` and return them as stored.

    Columns are matched by name and take the table's types; missing ones are null. Equal rows and
    known keys are appended like any other. The rows are first stored in a folder of their own, so what
    comes back is theirs alone, whoever else appends at the same time.
    """
    table = rows.sparkSession.read.parquet(path)
    fitted = store_reliably(rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema]), "appended")
    fitted.write.mode("append").parquet(path)
    return fitted


def write_checked(rows: DataFrame, path: str, rules: dict[str, Column]) -> dict[str, int]:
    """Write ``rows`` as a new table and return how many of them break each rule, counted on the way.

    A rule is a condition on one row; a row for which it is null breaks it too.
    """
    seen = Observation()
    broken = [F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()]
    rows.observe(seen, F.count(F.lit(1)).alias("_rows"), *broken).write.mode("errorifexists").parquet(path)
    return {name: seen.get[name] for name in rules}


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch (or retry of it) to its own folder.

    A replayed batch overwrites the folder it wrote before, so a restart never
    duplicates rows.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system (local, HDFS, object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)
