"""The operations tables as stored (one Parquet file or folder per table).

``Tables`` opens them lazily; Catalyst prunes the columns each job reads and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "branches", "staff", "supplies", "guests", "reservations", "rentals", "bills",
    "payments", "meter_readings", "room_services", "stock_entries", "inspections",
)


class Tables:
    """Lazy access to the operations tables under one folder.

    ``Tables(spark, "/data/ops").rentals`` reads ``/data/ops/rentals.parquet``.
    Overrides replace a table with a DataFrame (for instance a freshly
    repaired one) without touching storage.
    """

    def __init__(self, spark: SparkSession, root: str, **overrides: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **overrides: DataFrame) -> "Tables":
        merged = dict(self._cache)
        merged.update(overrides)
        return Tables(self.spark, self.root, **merged)
