"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

The patterns find well-formed e-mail and IP addresses, payment cards and phone numbers. The random field
labels all tokens that hold a digit or an at sign, in every document that has one. Its factors are a token's own
shape and the word before it, its neighbours on the line (the chain) and other mentions of similar tokens anywhere
in the document (the skip edges), so a number written badly in one place takes the label it clearly has in
another. The graph has loops; labels come from loopy message passing. Weights are learned by
pseudo-likelihood on a bounded sample, with the patterns' own matches as labels. Each match is learned from twice:
as it stands, and with what badly written ones lack hidden, which leaves its length and its context.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts at whole runs of digits and never gives digits back: the same matches, in linear time on long runs.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
MARKED = re.compile(r"[0-9@]")
SPACES = re.compile(r"\s+")
EDGE = ".,;:!?\"'()[]{}<>|"
#: Sure enough to report a token that no pattern found.
CERTAIN = 0.9
#: Characters of a text that are learned from, so that the sample fits the driver.
SAMPLE_CHARS = 20_000
WORD_BEFORE = re.compile(r"([^\W\d_]+)[^\w]*$")
#: Words before a token are told apart by so many hash values.
WORDS = 64
SHAPES = 15 + WORDS
#: The shapes that a badly written address or phone number lacks: a dot after the at sign, and a leading plus.
FORMAT = [2, 3]

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """As `EMAIL.finditer`, but only looking around at signs."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        m = EMAIL.match(text, start) if start < at else None
        if m:
            out.append((0, start, m.end()))
            done = m.end()
        at = text.find("@", max(done, at + 1))
    return out


def base_spans(text: str) -> list[Span]:
    """Matches of the patterns, by kind and start; matches that fail their check are dropped."""
    out = _emails(text)
    if DIGITS.search(text):
        out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append((2, *m.span()))
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.findall(m.group())) <= 15]
    return out


@dataclass
class Tokens:
    """The tokens of a document that hold a digit or an at sign, and the pairs that share a potential."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def tokens(text: str) -> Tokens:
    spans, at = [], 0
    while m := MARKED.search(text, at):
        start = end = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        gap = SPACES.search(text, end)
        end = at = gap.start() if gap else len(text)
        while start < end and text[start] in EDGE:
            start += 1
        while end > start and text[end - 1] in EDGE:
            end -= 1
        if start < end:
            spans.append((start, end))
    near = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] <= 3]
    digits = ["".join(DIGITS.findall(text[a:b])) for a, b in spans]
    worded = [any(c.isalpha() or c == "@" for c in text[a:b]) for a, b in spans]
    # A number may be written in several tokens, which then count together.
    first = list(range(len(spans)))
    for i, j in near:
        if not worded[i] and not worded[j] and not text[spans[i][1] : spans[j][0]].strip(" ()"):
            first[j] = first[i]
    together = [""] * len(spans)
    for i, at in enumerate(first):
        together[at] += digits[i]
    valid = [16 <= len(number) < 20 and luhn(number) for number in together]
    shapes, seen, skip = np.zeros((len(spans), SHAPES)), {}, []
    for i, (a, b) in enumerate(spans):
        t, n, letters, whole = text[a:b], len(digits[i]), any(c.isalpha() for c in text[a:b]), len(together[first[i]])
        shapes[i, :15] = (
            1, "@" in t, "@" in t and "." in t.rpartition("@")[2], t[0] == "+", t.count(".") == 3 and not letters and n <= 12, letters, not letters and n < 5,
            not letters and 5 <= n < 8, not letters and 8 <= n < 16, not letters and 16 <= n < 20, n >= 20, "=" in t or "_" in t, "-" in t,
            not letters and n < whole and 8 <= whole < 16, not letters and valid[first[i]],
        )
        start = spans[first[i]][0]
        if word := WORD_BEFORE.search(text, max(0, start - 30), start):
            shapes[i, 15 + crc32(word.group(1).lower().encode("utf-8", "surrogatepass")) % WORDS] = 1
        # Similar tokens: the same letters and digits, or the same last seven digits. Each is tied to the mention before it.
        for key in {re.sub(r"\W", "", t).lower()} | ({digits[i][-7:]} if n >= 7 and not letters else set()):
            if len(key) > 4:
                if key in seen:
                    skip.append((seen[key], i))
                seen[key] = i
    return Tokens(spans, shapes, np.array(near, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2))


def labels(found: Tokens, base: list[Span]) -> np.ndarray:
    """0, or one more than the kind of the base span that a token lies in."""
    out = np.zeros(len(found.spans), int)
    starts = np.array([a for a, _ in found.spans])
    ends = np.array([b for _, b in found.spans])
    for kind, a, b in base:
        out[(starts < b) & (ends > a)] = kind + 1
    return out


@dataclass
class Weights:
    shape: np.ndarray  # per shape feature and label
    chain: np.ndarray  # label by label, for neighbours
    skip: np.ndarray  # label by label, for similar tokens


def _around(pairs: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = np.zeros_like(y)
    np.add.at(out, pairs[:, 0], y[pairs[:, 1]])
    np.add.at(out, pairs[:, 1], y[pairs[:, 0]])
    return out


def learn(sample: list[str], steps: int = 300) -> Weights:
    """Pseudo-likelihood: each token's label is predicted from its shape and the labels around it."""
    features, answers = [np.zeros((0, SHAPES + 10))], [np.zeros((0, 5))]
    for text in sample:
        found = tokens(text)
        if found.spans:
            y = np.eye(5)[labels(found, base_spans(text))]
            features.append(np.hstack([found.shapes, _around(found.chain, y), _around(found.skip, y)]))
            answers.append(y)
            hidden = found.shapes[y[:, 0] == 0]
            hidden[:, FORMAT] = 0
            features.append(np.hstack([hidden, np.zeros((len(hidden), 10))]))
            answers.append(y[y[:, 0] == 0])
    x, y = np.vstack(features), np.vstack(answers)
    w = np.zeros((x.shape[1], 5))
    for _ in range(steps if len(x) else 0):
        z = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        w += 0.5 * (x.T @ (y - z / z.sum(axis=1, keepdims=True)) / len(x) - 1e-3 * w)
    chain, skip = w[SHAPES : SHAPES + 5], w[SHAPES + 5 :]
    # Similar tokens agree at least this much, also where the sample repeats none.
    return Weights(w[:SHAPES], (chain + chain.T) / 2, (skip + skip.T) / 2 + 3 * np.eye(5))


def beliefs(found: Tokens, w: Weights, known: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Label probabilities of all tokens by loopy message passing. `known` labels (over 0) are held fixed."""
    own = found.shapes @ w.shape
    own[known > 0] = np.where(np.arange(5) == known[known > 0][:, None], 0, -50)
    pairs = np.vstack([found.chain, found.skip])
    table = np.concatenate([np.repeat(w.chain[None], len(found.chain), 0), np.repeat(w.skip[None], len(found.skip), 0)])
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    table = np.exp(np.concatenate([table, table]))  # both potentials are symmetric
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), 5))
    for _ in range(rounds if len(pairs) else 0):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = total[source] - messages[back]
        sent = np.log(np.einsum("ij,ijk->ik", np.exp(sent - sent.max(axis=1, keepdims=True)), table))
        messages = (messages + sent - sent.mean(axis=1, keepdims=True)) / 2
    np.add.at(own, target, messages)
    own = np.exp(own - own.max(axis=1, keepdims=True))
    return own / own.sum(axis=1, keepdims=True)


def find_spans(text: str | None, w: Weights) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: those and the runs of other tokens that the field labels with certainty."""
    if not text or not MARKED.search(text):
        return [], []
    base = base_spans(text)
    found = tokens(text)
    known = labels(found, base)
    more: list[Span] = []
    if (known == 0).any():
        p = beliefs(found, w, known)
        best = np.where((known == 0) & (p.max(axis=1) >= CERTAIN), p.argmax(axis=1), 0)
        neighbours = set(map(tuple, found.chain.tolist()))
        for i in np.flatnonzero(best).tolist():
            kind, (start, end) = int(best[i]) - 1, found.spans[i]
            if more and best[i - 1] == best[i] and (i - 1, i) in neighbours:
                start = more.pop()[1]
            more.append((kind, start, end))
    return base, sorted(base + more)


def scan_personal_data(docs: DataFrame, sample_texts: int = 2_000, text: str = "text") -> DataFrame:
    """`docs` with `base` and `spans`, arrays of struct kind, start, end (characters, end exclusive) in order of
    kind and start: the patterns' matches, and those with what the random field adds.

    It is trained on up to `sample_texts` distinct texts with digits or at signs, picked by hash, and on the first
    `SAMPLE_CHARS` characters of each; every text is scanned whole. Null and empty texts
    have no spans. Columns named `base` or `spans` are replaced, others stay as they are.
    """
    marked = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).where(F.col("text").rlike("[0-9@]"))
    # Thinned by hash first, so that tasks hand over about as many texts as are asked for, not as many each.
    every = max(1, marked.count() // sample_texts)
    few = marked.where(F.pmod("hash", F.lit(every)) == 0).dropDuplicates(["hash"])
    weights = learn([r["text"] for r in few.orderBy("hash").limit(sample_texts).select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()])
    kind = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {kind}, spans {kind}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        return pd.DataFrame([tuple(map(named, find_spans(t, weights))) for t in texts], columns=["base", "spans"])

    both = docs.withColumn("_found", scan(F.col(text)))
    return both.withColumns({c: F.col(f"_found.{c}") for c in ("base", "spans")}).drop("_found")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: the patterns' matches by kind, a digest of them, and all spans as kind:start:end."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_personal_data(docs.select("doc_id", "text")).select("doc_id", *map(number, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
