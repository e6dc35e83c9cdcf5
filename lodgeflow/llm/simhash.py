"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; each is set where it is set in over half of the hashes of a text's
word shingles. Fingerprints link at `max_bits` or fewer differing bits.

* Equal fingerprints are one row from the start, so copies cost nothing further.
* The 64 bits are cut into `2 * max_bits` segments. Two linked fingerprints agree in at
  least `max_bits` of them, so pairs only need to meet in the cells of equal segments.
* Inside a cell, a table holds each fingerprint's Hamming distances to a set of reference
  fingerprints (pivots). Distances of linked fingerprints to any pivot differ by at most
  `max_bits`; pairs with a larger difference are discarded, the rest verified bit by bit.
* A cell emits a spanning forest of its links, never all pairs; cells too large for one
  task are split in parts that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.components import connected_components
from lodgeflow.session import store_reliably

SEED = 42
#: Fingerprints of one cell that meet in one task; larger cells are split.
CELL_ROWS = 20_000
#: Reference fingerprints: fixed pseudo-random 64-bit values.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes fold A-Z and split at ASCII space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 50_000):
        part = words[at : at + 50_000 + shingle - 1] if n > 1 else words
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if n > 1 else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within `max_bits` of each other, at most one less than there are rows."""
    own = prints.view(np.uint64)
    table = np.bitwise_count(own[:, None] ^ PIVOTS).astype(np.int8)
    links, rest = [], np.arange(len(own))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = rest
            for p in range(len(PIVOTS)):
                if len(near) == 0:
                    break
                near = near[np.abs(table[near, p] - table[i, p]) <= max_bits]
            near = near[np.bitwise_count(own[near] ^ own[i]) <= max_bits]
            if len(near):
                links += [(int(prints[i]), int(prints[j])) for j in near]
                queue += list(near)
                rest = np.setdiff1d(rest, near, assume_unique=True)
    return links


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints (column `print`) within `max_bits`."""
    parts = 2 * max_bits
    cuts = [round(64 * i / parts) for i in range(parts + 1)]
    masks = [sum((1 << cuts[s + 1]) - (1 << cuts[s]) for s in chosen) for chosen in combinations(range(parts), parts - max_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits"))
    crowded = cells.groupBy("mask", "bits").count().where(F.col("count") > CELL_ROWS)
    split = cells.join(crowded.withColumn("parts", F.ceil(F.col("count") / CELL_ROWS)).drop("count"), ["mask", "bits"], "left")
    part = F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1)))
    others = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    met = (
        split.withColumn("part", part)
        .withColumn("other", F.explode(others))
        .groupBy("mask", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {x for p in batch["prints"] for x in _forest(np.array(p, dtype=np.int64), max_bits)}
            yield pd.DataFrame(sorted(found), columns=["a", "b"], dtype=np.int64)

    return met.select("prints").mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: `key`, `print` (signed 64-bit fingerprint) and `component_id`, the
    smallest key reachable over links, the row's own included.

    Null, empty and blank texts have fingerprint 0, which links like any other. Rows with a null
    key are grouped too, but never name a component; one of such rows alone has a null id.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    read = store_reliably(docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("print")), "simhash")
    distinct = read.groupBy("print").agg(F.min("key").alias("first"))
    roots = connected_components(near_links(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return read.join(named.select("print", "component_id"), "print").select(F.col("key").alias(key), "print", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its group of near copies."""
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
