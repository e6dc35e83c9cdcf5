"""Line deduplication with exact reference counts and sharded cuckoo filters.

A table counts, for each distinct line, the documents that hold it. Documents can be added to and
deleted from it at any time, so every decision can be undone. Lines found in many documents are
*frequent*; cuckoo filters over them, one per shard of the key space, are small enough to visit every
document, so texts are never shuffled. A filter may also accept a few other lines; the
counts name them exactly, and they are carried along as exceptions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably

#: Frequent lines per filter.
SHARD_KEYS = 50_000
#: Filters take about 2.5 bytes a frequent line; beyond this many lines, documents and frequent lines are joined.
BROADCAST_KEYS = 20_000_000
#: Lines that a filter accepts wrongly are listed by name up to this many, some 50 MB on the driver; beyond it, too, the tables are joined.
EXCEPTIONS = 500_000
SLOTS = 4


def line_keys(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """A text's lines, and for each its key: ASCII space stripped at both ends, A-Z in lower case."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    return lines, [x.strip().lower() for x in lines]


def _long(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode("utf-8", "surrogatepass")) >= min_chars)


class CuckooFilter:
    """Set of 64-bit hashes that allows deletions: each is a 16-bit tag in one of two buckets."""

    def __init__(self, capacity: int, table: bytes | None = None):
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.8))))
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else np.frombuffer(table, np.uint16).reshape(-1, SLOTS)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.atleast_1d(np.asarray(hashes, np.uint64))
        tags = (hashes >> np.uint64(48)).astype(np.uint16)
        tags[tags == 0] = 1
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return tags, first, self._other(first, tags)

    def _other(self, bucket, tag):
        return bucket ^ (np.asarray(tag, np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def __contains__(self, value: int) -> bool:
        return bool(self.contains(np.array([value], np.uint64))[0])

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, a, b = self._places(hashes)
        return ((self.table[a] == tags[:, None]) | (self.table[b] == tags[:, None])).any(axis=1)

    def add(self, value: int) -> None:
        tags, a, b = self._places(np.array([value], np.uint64))
        tag, bucket = tags[0], int(a[0])
        for bucket in (int(a[0]), int(b[0])):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = tag
                return
        for turn in range(500):
            slot = turn % SLOTS
            tag, self.table[bucket, slot] = self.table[bucket, slot], tag
            bucket = int(self._other(bucket, tag))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = tag
                return
        raise OverflowError("the filter is full: build it anew with a larger capacity")

    def remove(self, value: int) -> None:
        """Deletes one added value."""
        tags, a, b = self._places(np.array([value], np.uint64))
        for bucket in (int(a[0]), int(b[0])):
            held = np.flatnonzero(self.table[bucket] == tags[0])
            if len(held):
                self.table[bucket, held[0]] = 0
                return
        raise KeyError(value)


def _hash(keys: list[bytes]) -> np.ndarray:
    """The 64-bit part of each stored key that the filters use."""
    return np.frombuffer(b"".join(k[:8] for k in keys), "<u8")


def count_lines(docs: DataFrame, min_chars: int = 1, text: str = "text") -> DataFrame:
    """`line` (128-bit digest of a line's key) and `n_docs`, the rows of `docs` that hold it."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"line": [xxhash.xxh3_128_digest(k) for t in batch["text"] for k in {k for k in line_keys(t)[1] if _long(k, min_chars)}]}, dtype=object)

    return docs.select(F.col(text).alias("text")).mapInPandas(digests, "line binary").groupBy("line").agg(F.count("*").alias("n_docs"))


def add_documents(counts: DataFrame, docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Reference counts with the lines of more documents."""
    return _merged(counts, count_lines(docs, min_chars))


def delete_documents(counts: DataFrame, docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Reference counts as if these documents had never been added."""
    return _merged(counts, count_lines(docs, min_chars).withColumn("n_docs", -F.col("n_docs")))


def _merged(counts: DataFrame, change: DataFrame) -> DataFrame:
    return counts.unionByName(change).groupBy("line").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def build_filters(frequent: DataFrame, n: int) -> list[bytes | None]:
    """A cuckoo filter for each shard of the `n` frequent lines; None where a shard has no line."""
    shards = -(-n // SHARD_KEYS) or 1

    def build(part: pd.DataFrame) -> pd.DataFrame:
        room = len(part)
        while True:
            held = CuckooFilter(room)
            try:
                for h in _hash(list(part["line"])):
                    held.add(h)
                return pd.DataFrame({"shard": [part["shard"].iloc[0]], "table": [held.table.tobytes()]})
            except OverflowError:
                room *= 2

    # Bytes 9 to 12 of the digest, as _marked() reads them.
    shard = F.pmod(F.conv(F.hex(F.substring("line", 9, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")
    built = frequent.select("line", shard.alias("shard")).groupBy("shard").applyInPandas(build, "shard int, table binary")
    tables = {r["shard"]: bytes(r["table"]) for r in built.collect()}
    return [tables.get(i) for i in range(shards)]


def _marked(digests: list[bytes], filters: list[bytes | None]) -> np.ndarray:
    """Which digests the filters accept."""
    out = np.zeros(len(digests), bool)
    if digests:
        hashes = _hash(digests)
        shard = np.frombuffer(b"".join(d[8:12] for d in digests), ">u4") % len(filters)
        for s in np.unique(shard):
            if filters[s] is not None:
                out[shard == s] = CuckooFilter(1, filters[s]).contains(hashes[shard == s])
    return out


RESULT = "text string, n_lines long, n_dropped long"


def _result(texts: list[list[bytes]], dropped: list[set[int]]) -> pd.DataFrame:
    kept = [b"\n".join(x for i, x in enumerate(lines) if i not in out) if out else b"\n".join(lines) for lines, out in zip(texts, dropped, strict=True)]
    return pd.DataFrame({"text": [k.decode("utf-8", "surrogatepass") for k in kept], "n_lines": [*map(len, texts)], "n_dropped": [*map(len, dropped)]})


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text", broadcast_keys: int = BROADCAST_KEYS, known: DataFrame | None = None
) -> DataFrame:
    """`docs` without the lines whose key is held by at least `min_docs` rows; other lines stay, joined by
    line feeds. Adds `n_lines` (before) and `n_dropped`, replacing columns of these names.

    A null or empty text is one empty line and comes back empty. Keys shorter than `min_chars`
    characters are never frequent. Repeated rows count as documents of their own.

    With `known`, reference counts from `count_lines`, `add_documents` or `delete_documents`, the documents
    counted there decide instead of `docs`; where `docs` should count too, add them first.
    """
    counts = count_lines(docs, min_chars, text)
    if known is not None:
        # Lines of `docs` that no counted document holds stay listed, as a filter may accept them.
        counts = counts.select("line").join(known, "line", "left").select("line", F.coalesce("n_docs", F.lit(0)).alias("n_docs"))
    counts = store_reliably(counts, "line_counts")
    frequent = counts.where(F.col("n_docs") >= min_docs)
    n = frequent.count()
    if n > broadcast_keys:
        return _dropped_by_join(docs, frequent, min_chars, text)
    context = docs.sparkSession.sparkContext
    filters = context.broadcast(build_filters(frequent, n))

    def accepted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[_marked(list(batch["line"]), filters.value)]

    # About one in 8,000 of the other lines.
    most = min(broadcast_keys, EXCEPTIONS)
    wrong = counts.where(F.col("n_docs") < min_docs).select("line").mapInPandas(accepted, "line binary").limit(most + 1).collect()
    if len(wrong) > most:
        return _dropped_by_join(docs, frequent, min_chars, text)
    exceptions = context.broadcast({bytes(r["line"]) for r in wrong})

    @F.pandas_udf(RESULT)
    def without(texts: pd.Series) -> pd.DataFrame:
        all_lines, dropped = [], []
        for t in texts:
            lines, keys = line_keys(t)
            places = [i for i, k in enumerate(keys) if _long(k, min_chars)]
            digests = [xxhash.xxh3_128_digest(keys[i]) for i in places]
            marks = _marked(digests, filters.value)
            dropped.append({i for i, d, m in zip(places, digests, marks, strict=True) if m and d not in exceptions.value})
            all_lines.append(lines)
        return _result(all_lines, dropped)

    return _replaced(docs, without(F.col(text)), text)


def _replaced(docs: DataFrame, result: Column, text: str) -> DataFrame:
    return docs.withColumn("_kept", result).withColumns({text: F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped")}).drop("_kept")


def _dropped_by_join(docs: DataFrame, frequent: DataFrame, min_chars: int, text: str) -> DataFrame:
    """The same result where the frequent lines are too many to visit every document."""

    @F.pandas_udf("array<binary>")
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([[xxhash.xxh3_128_digest(k) if _long(k, min_chars) else None for k in line_keys(t)[1]] for t in texts])

    @F.pandas_udf(RESULT)
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        return _result([line_keys(t)[0] for t in texts], [set() if d is None else set(d) for d in dropped])

    stored = store_reliably(docs.withColumn("_row", F.monotonically_increasing_id()), "line_dedup")
    lines = stored.select("_row", F.posexplode(digests(F.col(text))).alias("place", "line")).where(F.col("line").isNotNull())
    dropped = lines.join(frequent, "line", "left_semi").groupBy("_row").agg(F.collect_list("place").alias("_places"))
    return _replaced(stored.join(dropped, "_row", "left"), without(F.col(text), F.col("_places")), text).select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, those dropped because ten documents or more hold them, and a digest of the rest."""
    kept = drop_frequent_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
