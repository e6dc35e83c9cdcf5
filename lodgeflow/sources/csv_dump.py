"""Loading headed CSV dumps into typed tables."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_dump(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV files into ``schema``, keeping text exactly as written.

    No type is inferred: every field is read as text, matched to the declared
    column by header name ignoring case, then cast to the declared type, so
    digits-only text (ids, postal codes) keeps its leading zeros. Empty fields
    load as null, quoted fields may hold commas, doubled quotes and line
    breaks, and nothing is trimmed or re-cased. Each file is read by its own header, so
    files may differ in the order of their columns. Only a dump with quoted line breaks is read
    a whole file at a time; the files of any other are split among tasks.
    """
    lines = spark.read.text(paths)
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not lines.where(quotes % 2 == 1).isEmpty()

    def read(files: list[str]) -> DataFrame:
        return (spark.read.option("header", True).option("multiLine", broken)
                .option("quote", '"').option("escape", '"')
                .option("inferSchema", False).option("mode", "FAILFAST").csv(files))

    headers: dict[tuple[str, ...], list[str]] = {}
    for file in map(unquote, lines.inputFiles()):
        headers.setdefault(tuple(read([file]).columns), []).append(file)
    parts = []
    for columns, files in headers.items():
        by_name = {c.lower(): c for c in columns}
        missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
        if missing:
            raise ValueError(f"CSV header lacks declared columns: {missing}")
        parts.append(read(files).select(*[F.col(f"`{by_name[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                                          for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def load_csv_dump(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                  out: str) -> DataFrame:
    """Load CSV dumps with ``schema`` and write them as a new Parquet table at ``out``."""
    read_csv_dump(spark, paths, schema).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def scalar_schema(table: DataFrame) -> T.StructType:
    """The table's scalar (non-list, non-struct) columns, as a declared schema."""
    return T.StructType([f for f in table.schema.fields
                         if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))])
