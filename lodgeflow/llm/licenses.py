"""License scan: an exact set-similarity join between text blocks and license templates.

Every document is read as overlapping blocks of words. A block matches a template when it
holds at least the template's `containment` share of the template's distinct words. The join
finds every such block without comparing all blocks with all templates:

* words are ordered by how often the corpus uses them, rarest first, so a template's
  *prefix* (the few words of which any matching block must hold one) is made of rare words;
* only blocks that hold a prefix word become candidates, by an equality join on that word;
* a candidate is dropped when its block has too few words, or when the position of the
  shared word in both ordered sets leaves too few words for the needed overlap;
* the survivors' overlaps are counted exactly.

Blocks are twice as long as the longest template and start once per template length, so
every span as long as a template lies whole in some block. All of it is DataFrame functions.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.columns import WORD, words


@dataclass(frozen=True)
class Template:
    """`in_order` templates also need their words to stand consecutively; their places are kept."""

    label: str
    text: str
    containment: float = 0.8
    in_order: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())


#: Short license phrases, matched word for word.
PHRASES = (
    Template("cc-by", "cc by", 1.0, in_order=True),
    Template("gpl", "general public license", 1.0, in_order=True),
    Template("reserved", "all rights reserved", 1.0, in_order=True),
)

#: Opening sentences of common licenses, matched by the share of their words in a block.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike International License"),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def word_order(docs: DataFrame, vocabulary: set[str], text: str = "text") -> list[str]:
    """The vocabulary, rarest word of the corpus first. At most one row per word reaches the driver."""
    known = sorted(vocabulary)
    used = docs.select(F.explode(F.filter(words(F.col(text)), lambda w: w.isin(known))).alias("word"))
    counts = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per input row: `key`, `n_words` and `matches`, one entry per matching block and
    template with `label`, `block` (its first word, from 0), `containment`, `in_order` and
    `places` (where an in-order template starts; each place is listed once).

    A null or empty text has no words and no matches. Rows that repeat a key, or have a null
    key, are scanned one by one. Other columns of `docs` are ignored.
    """
    order = word_order(docs, {w for t in templates for w in t.words}, text)
    rank = {w: i for i, w in enumerate(order)}
    half = max(len(t.words) for t in templates)
    rules, prefix_words = [], set()
    for t in templates:
        ranks = sorted({rank[w] for w in t.words})
        needed = math.ceil(t.containment * len(ranks) - 1e-9)
        for i, r in enumerate(ranks[: len(ranks) - needed + 1]):
            prefix_words.add(order[r])
            rules.append(
                F.struct(
                    F.lit(order[r]).alias("word"), F.lit(r).alias("rank"), F.lit(i).alias("at"), F.lit(needed).alias("needed"),
                    F.array(*map(F.lit, ranks)).alias("ranks"), F.lit(t.label).alias("label"),
                    F.lit(t.in_order).alias("in_order"), F.array(*map(F.lit, t.words)).alias("phrase"),
                )
            )
    rules = docs.sparkSession.range(1).select(F.inline(F.array(*rules)))  # a row per template and prefix word

    prefixed = sorted(prefix_words)
    read = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), words(F.col(text)).alias("words"))
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(prefixed), F.floor(i / half).cast("int"))))
    blocks = F.filter(F.array_distinct(F.concat(hits, F.transform(hits, lambda b: b - 1))), lambda b: b >= 0)
    held = (
        read.select("key", "row", "words", F.explode_outer(blocks).alias("block"))
        .withColumn("start", F.col("block") * half)
        .withColumn("held", F.array_distinct(F.slice("words", F.col("start") + 1, 2 * half)))
    )
    ordered = F.array_sort(
        F.transform(F.filter("held", lambda w: w.isin(order)), lambda w: (F.array_position(F.array(*map(F.lit, order)), w) - 1).cast("int"))
    )
    candidates = held.withColumn("own", F.when(F.col("block").isNotNull(), ordered)).select(
        "*", F.explode_outer(F.filter("held", lambda w: w.isin(prefixed))).alias("word")
    )
    # The rules are a fixed table of a few dozen rows.
    joined = candidates.join(F.broadcast(rules), "word", "left")
    shared = F.array_intersect("own", "ranks")
    left_in_block = F.size("own") - F.array_position("own", F.col("rank")).cast("int") + 1
    is_match = (
        (F.size("held") >= F.col("needed"))
        & (F.least(F.size("ranks") - F.col("at"), left_in_block) >= F.col("needed"))
        & (F.size(shared) >= F.col("needed"))
        & (F.array_min(shared) == F.col("rank"))  # reached by its first shared word: counted once
    )
    starts = F.sequence("start", F.least(F.col("start") + half, F.size("words")) - 1)
    places = F.filter(starts, lambda s: F.slice("words", s + 1, F.size("phrase")) == F.col("phrase"))
    match = F.struct(
        "label", F.col("start").alias("block"), (F.size(shared) / F.size("ranks")).alias("containment"), "in_order",
        F.when(F.col("in_order") & (F.col("start") < F.size("words")), places).otherwise(F.array().cast("array<int>")).alias("places"),
    )
    found = joined.select("key", "row", F.size("words").alias("n_words"), F.when(is_match, match).alias("match"))
    return (
        found.groupBy("key", "row")
        .agg(F.first("n_words").alias("n_words"), F.collect_list("match").alias("matches"))
        .select(
            F.col("key").alias(key), "n_words",
            F.filter("matches", lambda m: ~m["in_order"] | (F.size(m["places"]) > 0)).alias("matches"),
        )
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of the license phrases, and the labels of phrases and
    notices (distinct, sorted, comma-joined); `score` is the highest containment of a match."""
    scanned = scan_licenses(docs)
    base = F.filter("matches", lambda m: m["in_order"])
    places = F.flatten(F.transform(base, lambda m: m["places"]))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return scanned.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
