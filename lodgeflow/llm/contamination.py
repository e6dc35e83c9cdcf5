"""Benchmark decontamination by winnowed fingerprints.

A *window* is a run of consecutive words of a benchmark item; a document is contaminated
where one occurs. Comparing all windows would move every position of the corpus, so both sides keep the
minimum hash of the word 5-grams in each window. Equal windows have equal minima, so a
join on these fingerprints misses no shared window, and runs of positions with one
fingerprint are stored once. Hits are then extended: the windows that such a run
covers are compared word for word. All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.columns import words

GRAM = 5
#: Benchmark windows up to this number are broadcast (some 200 bytes each); beyond it both sides are shuffled.
BROADCAST_WINDOWS = 500_000


def _grams(hashes: str, n: int) -> Column:
    """Hashes of the n-grams of an array of word hashes."""
    all_starts = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(F.col(hashes), i + j) for j in range(1, n)]))
    return F.slice(all_starts, 1, F.greatest(F.size(hashes) - n + 1, F.lit(0)))


def _split(length: int, window: int) -> tuple[int, int]:
    """Words per gram and grams per window: short items are one gram each."""
    return (GRAM, window - GRAM + 1) if length == window and window > GRAM else (length, 1)


def benchmark_windows(items: DataFrame, window: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """`item`, `length` and `phrase` (the words, space-joined) of each window; items shorter than
    `window` words are one window, items without words have none."""
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    return (
        items.select(F.col(key).alias("item"), words(F.col(text)).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", length)
        .select("item", "length", "words", F.explode(starts).alias("start"))
        .select("item", "length", F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("phrase"))
        .distinct()
    )


def _fingerprint(phrase: str, length: int, window: int) -> Column:
    n, _ = _split(length, window)
    hashes = F.transform(F.split(phrase, " "), lambda w: F.xxhash64(w))
    grams = [F.xxhash64(*[F.get(hashes, F.lit(i + j)) for j in range(n)]) for i in range(length - n + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: `key`, `n_words`, `spans` (struct start, end: word ranges of the
    occurring windows, end exclusive, in order) and `items` (ids with occurring windows).

    Null and empty texts have no words and no hits, on either side. Rows that repeat a key or
    have a null key are judged one by one; items with a null id count for hits but are
    not listed. With an empty benchmark nothing is hit. Other columns are ignored.
    """
    known = benchmark_windows(items, window)
    sizes = {r["length"]: r["count"] for r in known.groupBy("length").count().collect()}  # at most `window` rows
    small = sum(sizes.values()) <= BROADCAST_WINDOWS

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    read = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), words(F.col(text)).alias("words"))
    hashed = read.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("grams", _grams("hashes", GRAM))
    at = hashed.select("key", "row", "words", "hashes", "grams", F.posexplode_outer("hashes").alias("start", "hash"))

    def least(wide: int, shift: int = 0) -> Column:
        return F.least(*[F.get(F.col("grams"), F.col("start") + i + shift) for i in range(wide)])

    kept = []
    for length in sorted(sizes) or [window]:
        n, wide = _split(length, window)
        if wide > 1:
            # One entry for each run of windows with the same minimum, cut every `wide` positions.
            fresh = (F.col("start") % wide == 0) | (least(wide) != least(wide, -1))
            value = F.when((F.col("start") <= F.size("grams") - wide) & fresh, least(wide))
        else:
            gram = F.xxhash64(*[F.get(F.col("hashes"), F.col("start") + i) for i in range(n)])
            value = F.when(F.col("start") <= F.size("hashes") - n, gram)
        kept.append(F.struct(F.lit(length).alias("length"), F.lit(wide).alias("wide"), value.alias("print")))
    # The first position stays for every document, hit or not.
    entries = (
        at.select("key", "row", "words", F.coalesce("start", F.lit(0)).alias("start"), F.inline(F.array(*kept)))
        .where(F.col("print").isNotNull() | (F.col("start") == 0))
        .select(
            "key", "row", "length", "wide", "print", "start", F.size("words").alias("n_words"),
            F.slice("words", F.col("start") + 1, F.col("length") + F.col("wide") - 1).alias("near"),
        )
    )
    prints = [known.where(F.col("length") == n).select("length", _fingerprint("phrase", n, window).alias("print")) for n in sizes]
    prints = reduce(DataFrame.unionByName, prints or [known.select("length", F.lit(0).cast("long").alias("print"))])
    met = (
        entries.join(side(prints.distinct().withColumn("met", F.lit(True))), ["length", "print"], "left")
        .where(F.col("met") | (F.col("start") == 0))
        .withColumn("shift", F.explode(F.when(F.col("met"), F.sequence(F.lit(0), F.col("wide") - 1)).otherwise(F.array(F.lit(0)))))
    )
    at = met.select(
        "key", "row", "n_words", "length", (F.col("start") + F.col("shift")).alias("start"),
        F.when(F.col("met"), F.array_join(F.slice("near", F.col("shift") + 1, F.col("length")), " ")).alias("phrase"),
    )
    found = at.join(side(known.withColumn("hit", F.lit(True))), ["length", "phrase"], "left")
    span = F.when(F.col("hit"), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    return (
        found.groupBy("key", "row")
        .agg(F.first("n_words").alias("n_words"), F.array_sort(F.collect_set(span)).alias("spans"), F.collect_set("item").alias("items"))
        .drop("row")
        .withColumnRenamed("key", key)
    )


def words_hit(spans: str) -> Column:
    """Words covered by ordered spans, each word once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def step(acc: Column, s: Column) -> Column:
        new = F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(acc["end"], s["end"]).alias("end"))

    return F.aggregate(spans, start, step, lambda acc: acc["n"])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages of ten words, and the items they come from."""
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = words_hit("spans").cast("long")
    return find_contamination(docs, items).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
