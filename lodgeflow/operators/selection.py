"""The n-th smallest of very many texts, without ordering them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters looked at in one pass, and texts that the driver orders itself in the end.
STEP, FEW = 3, 1_000


def nth_smallest(texts: DataFrame, column: str, n: int) -> str | None:
    """The ``n``-th smallest text (from 1), of evenly spread ones such as hashes in hexadecimal; None where ``n`` is under 1.

    Each pass counts the texts by their next few characters and keeps only those that share the wanted one's. The
    counts are at most 4,096 for hexadecimal digits, so the driver handles little however many texts there are.
    """
    prefix, before = "", 0
    while n > 0:
        near = texts.where(F.col(column).startswith(prefix))
        counts = near.groupBy(F.substring(column, len(prefix) + 1, STEP).alias("next")).count().orderBy("next").collect()
        for row in counts:
            if before + row["count"] >= n:
                break
            before += row["count"]
        else:
            raise ValueError(f"there are only {before} texts")
        prefix += row["next"]
        if row["count"] <= FEW or not row["next"]:
            rest = texts.where(F.col(column).startswith(prefix)).orderBy(column).select(column).collect()
            return rest[n - before - 1][0]
    return None
