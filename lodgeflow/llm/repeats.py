"""Removal of long repeated byte strings, with suffix sorting where texts may repeat.

A byte goes when a string of `length` bytes that covers it also starts earlier in the corpus. Sorting
every suffix of a large corpus is out of reach, and not needed:

* From each run of `length` bytes the smallest hash of `GRAM` bytes is kept (an *anchor*). Equal
  strings keep equal anchors, so repeats only need to be looked for around equal anchors.
* Around each anchor lie its *sides*: the bytes before and after it that such a string can reach.
  Anchors whose sides are equal to an earlier one's repeat whole; one per distinct pair of sides is left.
* Those are ordered by their right sides, and by their left sides read backwards. The suffix sort is
  deep-shallow: multikey quicksort on machine words to a shallow depth, then a blind trie for each
  group that still shares its prefix. The common prefixes of neighbours then tell, for every place a string may start
  at, which anchors share it, and which of them is the earliest.
* An anchor with more distinct sides than one task should sort (the edge of a passage that very many texts
  quote) has its strings grouped by their digests instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably

GRAM = 32
SHALLOW = 40  # bytes ordered by quicksort
#: Anchors of one gram that are sorted together; the strings of larger groups are grouped by digest.
GROUP_ROWS = 20_000


def _over_runs(x: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """Least or largest value of every `n` consecutive ones."""
    size = 1
    while 2 * size <= n:
        x, size = pick(x[:-size], x[size:]), 2 * size
    return pick(x[: len(x) - (n - size)], x[n - size :]) if n > size else x


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest in some run of `length` bytes."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    factor, h = 0xD6E8FEB86659FD93, np.frombuffer(data, np.uint8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    size = 1
    while size < GRAM:  # hashes of 2, 4, 8, ... bytes
        h = h[:-size] * np.uint64(factor) + h[size:]
        h ^= h >> np.uint64(31)
        factor, size = (factor * factor | 1) % 2**64, 2 * size
    wide = length - GRAM + 1
    least = _over_runs(h, wide, np.minimum)
    none = np.zeros(wide - 1, np.uint64)
    places = np.flatnonzero(h == _over_runs(np.concatenate([none, least, none]), wide, np.maximum))
    return places, h[places].view(np.int64)


def sides(data: bytes, at: int, length: int) -> tuple[bytes, bytes]:
    """The bytes before an anchor, backwards, and those from its start on."""
    return data[max(0, at - length + GRAM) : at][::-1], data[at : at + length]


def _trie_order(strings: list[bytes]) -> list[int]:
    """Order of equally long strings by a blind trie, whose nodes only know the place where their strings part."""
    root: int | list = 0  # a leaf is a string's number; a node is [place, {byte: child}]
    same: dict[int, list[int]] = {0: [0]}
    for i, s in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, list):
            node = node[1].get(s[node[0]], next(iter(node[1].values())))
        other = strings[node]
        if other == s:
            same[node].append(i)
            continue
        same[i] = [i]
        differ = int.from_bytes(s) ^ int.from_bytes(other)
        place = len(s) - (differ.bit_length() + 7) // 8
        parent, node = None, root
        while isinstance(node, list) and node[0] < place:
            parent, node = node, node[1][s[node[0]]]
        if isinstance(node, list) and node[0] == place:
            node[1][s[place]] = i
            continue
        split = [place, {other[place]: node, s[place]: i}]
        if parent is None:
            root = split
        else:
            parent[1][s[parent[0]]] = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out += same[node]
    return out


def deep_shallow_order(groups: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order of rows of bytes by group, then bytes."""
    width = -(-rows.shape[1] // 8) * 8
    padded = np.zeros((len(rows), width), np.uint8)
    padded[:, : rows.shape[1]] = rows
    words = padded.view(">u8").astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    part = np.cumsum(np.diff(groups[order], prepend=groups[order[:1]]) != 0)
    tied = np.arange(len(order))
    for depth in range(min(SHALLOW // 8, words.shape[1])):
        tied = tied[np.isin(part[tied], np.flatnonzero(np.bincount(part[tied]) > 1))]
        if not len(tied):
            return order
        some = order[tied]
        inner = np.lexsort((words[some, depth], part[tied]))
        order[tied] = some = some[inner]
        key = words[some, depth]
        new = np.append(True, (key[1:] != key[:-1]) | (np.diff(part[tied]) != 0))
        part[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] + len(order) * (depth + 1)
        part = np.unique(part, return_inverse=True)[1]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b - a > 1:
            own = order[a:b]
            order[a:b] = own[_trie_order([rows[i].tobytes() for i in own])]
    return order


def _classes(groups: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows, and the length of the prefix each shares with the one before it (-1: another group)."""
    order = deep_shallow_order(groups, rows)
    g, r = groups[order], rows[order]
    same = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 50_000):
        part = slice(at, min(at + 50_000, len(order)))
        before = slice(part.start - 1, part.stop - 1)
        differ = r[part] != r[before]
        same[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    same[np.append(True, g[1:] != g[:-1])] = -1
    return order, same


def covered(groups: np.ndarray, first: np.ndarray, left: list[bytes], right: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor the nearest and farthest distance before it at which a string starts that an anchor
    of its group with a smaller `first` has too; -1 where there is none."""
    reach = length - GRAM
    lefts = np.array([s.ljust(reach, b"\0") for s in left], f"S{reach}").view(np.uint8).reshape(-1, reach)
    rights = np.array([s.ljust(length, b"\0") for s in right], f"S{length}").view(np.uint8).reshape(-1, length)
    n_left, n_right = np.array([*map(len, left)]), np.array([*map(len, right)])
    (lo, l_same), (ro, r_same) = _classes(groups, lefts), _classes(groups, rights)
    near, far = np.full((2, len(groups)), -1)
    l_class, r_class = np.zeros((2, len(groups)), np.int64)
    for back in range(reach + 1):
        l_class[lo], r_class[ro] = np.cumsum(l_same < back), np.cumsum(r_same < length - back)
        whole = np.flatnonzero((n_left >= back) & (n_right >= length - back))
        key = l_class[whole] * (len(groups) + 1) + r_class[whole]
        order = np.lexsort((first[whole], key))
        later = whole[order[1:][key[order[1:]] == key[order[:-1]]]]
        near[later[near[later] < 0]] = back
        far[later] = back
    return near, far


def repeated_spans(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """`key` and byte ranges `start`, `end` (exclusive) that strings of `length` bytes cover which also start
    earlier: in a row with a smaller key, or before in the same row. Ranges may overlap. Keys must be unique and not null."""
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where(F.octet_length("text") >= length)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for doc, t in zip(batch["doc"], batch["text"], strict=True):
                data = t.encode("utf-8", "surrogatepass")
                places, grams = anchors(data, length)
                before, after = np.minimum(places, length - GRAM), np.minimum(len(data) - places, length)
                cuts = zip((places - before).tolist(), (places + after).tolist(), before.tolist(), strict=True)
                shared = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b], n) for a, b, n in cuts), np.uint64, len(places)).view(np.int64)
                held.append((grams, shared, np.full(len(places), doc), places, before, after))
                size += len(places)
                if size > 100_000:
                    yield frame(held)
                    held, size = [], 0
            if held:
                yield frame(held)

    def frame(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        columns = map(np.concatenate, zip(*held, strict=True))
        batch = pd.DataFrame(dict(zip(("gram", "sides", "doc", "at", "before", "after"), columns, strict=True))).sort_values(["sides", "doc", "at"])
        # Sides that stand earlier in the same batch are known to repeat; keys of their own spread them over tasks.
        batch["within"] = batch.duplicated("sides")
        own = batch["doc"] * 0x2545F4914F6CDD1D + (batch["at"] + 1) * 0x9E3779B97F4A7C1
        return batch.assign(gram=batch["gram"] ^ own.where(batch["within"], 0))

    found = source.mapInPandas(find, "gram long, sides long, doc long, at int, before int, after int, within boolean")
    group = Window.partitionBy("gram")
    earlier = F.lag("sides").over(group.orderBy("sides", "doc", "at"))
    known = store_reliably(
        found.select("*", earlier.alias("earlier"), F.min("sides").over(group).alias("low"), F.max("sides").over(group).alias("high"))
        .withColumn("again", F.col("within") | F.coalesce(F.col("earlier") == F.col("sides"), F.lit(False)))
        .where("again OR low != high").drop("earlier", "low", "high", "sides", "within"),
        "anchors",
    )
    whole = known.where("again AND before + after >= " + str(length)).select("doc", (F.col("at") - F.col("before")).cast("int").alias("start"), (F.col("at") + F.col("after")).cast("int").alias("end"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, t, wanted in zip(batch["doc"], batch["text"], batch["wanted"], strict=True):
                data = t.encode("utf-8", "surrogatepass")
                rows += [(w["gram"], doc, w["at"], *sides(data, w["at"], length)) for w in wanted]
            yield pd.DataFrame(rows, columns=["gram", "doc", "at", "left", "right"])

    def texts_with(found: DataFrame) -> DataFrame:
        return source.join(found.groupBy("doc").agg(F.collect_list(F.struct("gram", "at")).alias("wanted")), "doc")

    rest = known.where("NOT again")
    crowded = store_reliably(rest.groupBy("gram").count().where(F.col("count") > group_rows).select("gram"), "crowded")
    apart = texts_with(rest.join(crowded, "gram", "left_anti")).mapInPandas(cut, "gram long, doc long, at int, left binary, right binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in [*batches, None]:
            ready = held
            if batch is not None:
                held = batch if held is None else pd.concat([held, batch])
                open_group = held["gram"] == held["gram"].iloc[-1] if len(held) else []
                ready, held = (held[~open_group], held[open_group]) if len(held) else (None, None)
            if ready is None or ready.empty:
                continue
            first = np.empty(len(ready), np.int64)
            first[np.lexsort((ready["at"], ready["doc"]))] = np.arange(len(ready))
            near, far = covered(ready["gram"].to_numpy(), first, list(ready["left"]), list(ready["right"]), length)
            ready = ready.assign(start=ready["at"] - far, end=ready["at"] - near + length)[["doc", "start", "end"]]
            yield ready[far >= 0]

    partly = apart.repartition("gram").sortWithinPartitions("gram").mapInPandas(compare, "doc long, start int, end int")
    spans = whole.unionByName(partly)
    if not crowded.isEmpty():
        spans = spans.unionByName(_repeated_by_digest(texts_with(rest.join(crowded, "gram", "left_semi")), length))
    return spans.withColumnRenamed("doc", key)


def _repeated_by_digest(texts: DataFrame, length: int) -> DataFrame:
    """The same ranges for strings around the anchors `wanted` of each text, found by grouping equal strings."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, t, wanted in zip(batch["doc"], batch["text"], batch["wanted"], strict=True):
                data = t.encode("utf-8", "surrogatepass")
                near = {s for w in wanted for s in range(max(0, w["at"] - length + GRAM), min(w["at"], len(data) - length) + 1)}
                starts = sorted(near)
                yield pd.DataFrame({"string": [xxhash.xxh3_128_digest(data[s : s + length]) for s in starts], "doc": doc, "start": starts})

    placed = store_reliably(texts.mapInPandas(strings, "string binary, doc long, start int"), "strings")
    first = placed.groupBy("string").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = placed.join(first, "string").where(F.struct("doc", "start") != F.col("first"))
    return later.select("doc", "start", (F.col("start") + length).alias("end"))


def drop_repeats(docs: DataFrame, length: int = 100, text: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """`docs` with `kept` (the bytes that stay), `n_bytes`, `n_removed` and `n_spans` (runs of removed bytes),
    replacing columns of these names. `docs` needs a column `doc_id`.

    A null or empty text has no bytes. Rows that repeat a `doc_id` are ordered by their text; a null id comes last.
    """
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    keyed, key = docs.drop(*names), "doc_id"
    odd = keyed.groupBy(key).count().where("count > 1 OR doc_id IS NULL").limit(1).count()
    if odd:  # number the rows, so that each has a key of its own
        keyed = store_reliably(keyed.repartitionByRange(F.col(key).asc_nulls_last(), F.col(text)).sortWithinPartitions(F.col(key).asc_nulls_last(), text).withColumn("_row", F.monotonically_increasing_id()), "repeats")
        key = "_row"
    spans = repeated_spans(keyed, length, key, text, group_rows).groupBy(key).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def without(texts: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, own in zip(texts, all_spans, strict=True):
            data, kept, at, n = (t or "").encode("utf-8", "surrogatepass"), [], 0, 0
            for s in own if own is not None else []:
                if s["start"] > at or at == 0:
                    kept.append(data[at : s["start"]])
                    n += 1
                at = max(at, s["end"])
            kept = b"".join([*kept, data[at:]])
            rows.append((kept, len(data), len(data) - len(kept), n))
        return pd.DataFrame(rows, columns=names)

    both = keyed.join(spans, key, "left").withColumn("_kept", without(F.col(text), F.col("_spans")))
    return both.withColumns({c: F.col(f"_kept.{c}") for c in names}).drop("_kept", "_spans", "_row")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document what strings of 100 bytes that stand earlier in the corpus leave of it."""
    return drop_repeats(docs.select("doc_id", "text")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
