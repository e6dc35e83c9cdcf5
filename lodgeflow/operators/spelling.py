"""Names that are at most one edit apart, without comparing every name with every other.

Of two texts one edit apart, both can be turned into the same text by deleting at most one character of each. So
texts only need to meet where such a shortened form is equal; the few that do are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this many rows with the same equal columns are compared one by one.
CROWD = 1000


def spelled(name: Column | str) -> Column:
    """``name`` as it is compared: trimmed and in lower case, null where nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def shortened(name: Column) -> Column:
    """``name`` itself and every form of it that lacks one character."""
    size = F.char_length(name)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))
    return F.array_distinct(F.concat(F.array(name), without))


def within_one_edit(left: DataFrame, right: DataFrame, names: list[str], equal: list[str] | None = None) -> DataFrame:
    """Pairs of rows whose ``names`` are each at most one inserted, deleted or replaced character apart and whose ``equal``
    columns are equal. Both sides have the same columns; they come back as the structs ``a`` and ``b``.

    Rows with a null name or equal column match nothing. Give each side distinct names: equal ones all pair up.
    Where few rows have the same ``equal`` columns, they are compared one by one, which takes far less than their shortened forms.
    """
    equal = equal or []
    keys = [f"_equal{i}" for i in range(len(equal))]

    def keyed(side: DataFrame, alias: str) -> DataFrame:
        return side.dropna(subset=[*names, *equal]).select(F.struct(*side.columns).alias(alias), *[F.col(c).alias(k) for c, k in zip(equal, keys, strict=True)])

    a, b = keyed(left, "a"), keyed(right, "b")
    if equal:
        crowds = b.groupBy(keys).count().where(F.col("count") > CROWD).select(keys)
        few = a.join(crowds, keys, "left_anti").join(b.hint("merge"), keys).select("a", "b")
        met = few.unionByName(_sharing_forms(a.join(crowds, keys, "left_semi"), b.join(crowds, keys, "left_semi"), names, keys))
    else:
        met = _sharing_forms(a, b, names, keys)
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in equal]
    near = [F.levenshtein(F.col(f"a.{n}"), F.col(f"b.{n}"), 1) >= 0 for n in names]
    return met.where(reduce(Column.__and__, [*same, *near])).distinct()


def _sharing_forms(a: DataFrame, b: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """Pairs of rows that share a shortened form of every name, and a few others whose hashes happen to be equal.

    A row has dozens of forms, so only hashes of them are shuffled. Spark takes the forms to be as few as the rows and would
    broadcast them, hence the merge joins.
    """
    def forms(side: DataFrame, alias: str) -> DataFrame:
        out = side
        for i, name in enumerate(names):
            out = out.withColumn(f"_form{i}", F.explode(shortened(F.col(f"{alias}.{name}"))))
        return out.select(F.xxhash64(*keys, *[f"_form{i}" for i in range(len(names))]).alias("_form"), F.xxhash64(alias).alias(f"_{alias}"))

    met = forms(a, "a").join(forms(b, "b").hint("merge"), "_form").select("_a", "_b").distinct()
    return (met.join(a.select("a", F.xxhash64("a").alias("_a")).hint("merge"), "_a")
            .join(b.select("b", F.xxhash64("b").alias("_b")).hint("merge"), "_b").select("a", "b"))
