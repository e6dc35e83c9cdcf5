"""Keyed patches applied to a table: the set-based form of ``UPDATE .. WHERE key = ..``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_patches(base: DataFrame, patches: DataFrame, keys: list[str], columns: list[str],
                  eligible: DataFrame | None = None, where: Column | None = None) -> DataFrame:
    """Replace ``columns`` of ``base`` rows whose ``keys`` match a patch.

    A matched patch replaces every listed column, null values included; rows
    without a patch and unlisted columns keep their values. ``where`` (a condition on the
    base row) or ``eligible`` (a DataFrame of keys) limits which base rows may take a patch. Patch keys
    are unique; patches naming no row change nothing.
    """
    p = patches.select(*keys, *[F.col(c).alias(f"_patch_{c}") for c in columns],
                       F.lit(True).alias("_patched"))
    if eligible is not None:
        p = p.join(eligible.select(*keys).distinct(), keys, "left_semi")
    joined = base.join(p, keys, "left")
    taken = F.col("_patched") if where is None else F.col("_patched") & where
    out = [
        (F.when(taken, F.col(f"_patch_{c}")).otherwise(F.col(c)).alias(c)
         if c in columns else F.col(c))
        for c in base.columns
    ]
    return joined.select(*out)
