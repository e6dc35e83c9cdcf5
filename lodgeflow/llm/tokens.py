"""SentencePiece encoding and decoding for BPE models with byte fallback.

Pieces never reach across the start of a word, so each distinct word is encoded once. Every
occurrence of every piece is an edge between two places of a word. Edges are relaxed
in order of their end: the encoding of a word up to a place ends with the one piece that
could also follow the encoding up to that piece's start. Two pieces can stand side by side if
undoing their merges, latest first, never uncovers an earlier merge across their border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from lodgeflow.llm.pieces import PieceIndex, WordTable, load_pieces, row_parts

#: A word with the spaces before it, spaces before a line's end, or a line feed (never part of a longer piece).
CHUNK = re.compile(r" *[^ \n]+| +|\n")
NEVER = np.iinfo(np.int64).max


class Tokenizer:
    def __init__(self, model: str):
        self.pieces, scores, self.bytes = load_pieces(model)
        self.index = PieceIndex(self.pieces)
        ids = {p: i for i, p in enumerate(self.pieces) if p}
        if "\n" in {c for p in ids for c in p}:
            raise ValueError("line feeds within pieces are not supported")
        # A piece's rank is its place in the order of merges; characters are there from the start. The last row is for id -1.
        self.rank = np.full(len(self.pieces) + 1, -1)
        merged = [i for p, i in ids.items() if len(p) > 1]
        self.rank[merged] = np.unique(-scores[merged], return_inverse=True)[1]
        pairs = {}
        self.left, self.right = np.full((2, len(self.pieces) + 1), -1)
        for p, i in ids.items():
            made = [(ids[p[:n]], ids[p[n:]]) for n in range(1, len(p)) if p[:n] in ids and p[n:] in ids]
            pairs |= {a * len(self.pieces) + b: self.rank[i] for a, b in made}
        self.pair_keys = np.array([*sorted(pairs), NEVER])
        self.pair_ranks = np.array([*(pairs[k] for k in sorted(pairs)), NEVER])
        self.may_join = np.zeros(1 << 22, bool)  # most pairs never merge, which this tells at once
        self.may_join[self._slot(self.pair_keys[:-1])] = True
        for p in sorted(ids, key=lambda p: self.rank[ids[p]]):
            if len(p) > 1:
                self.left[ids[p]], self.right[ids[p]] = self._last_merge(p, ids)
        self.words = WordTable(self.encode_words)

    def _last_merge(self, piece: str, ids: dict[str, int]) -> tuple[int, int]:
        parts = list(piece)
        while len(parts) > 2:
            found = [(self.rank[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids]
            if not found:
                raise ValueError(f"the model's merges never make its piece {piece!r}")
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return ids[parts[0]], ids[parts[1]]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B1 >> 16) & (len(self.may_join) - 1)

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the piece that two pieces would merge to, or `NEVER`."""
        key = a * len(self.pieces) + b
        out = np.full(len(key), NEVER)
        maybe = np.flatnonzero(self.may_join[self._slot(key)] & (a >= 0) & (b >= 0))
        at = np.searchsorted(self.pair_keys, key[maybe])
        out[maybe] = np.where(self.pair_keys[at] == key[maybe], self.pair_ranks[at], NEVER)
        return out

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the text of pieces `a` and `b` together is encoded as just these two."""
        out = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), NEVER)
        while len(at):
            early = self._joined(a, b) < limit
            out[at[early]] = False
            ra, rb = self.rank[a], self.rank[b]
            on = ~early & ((ra >= 0) | (rb >= 0))
            at, a, b, ra, rb = at[on], a[on], b[on], ra[on], rb[on]
            undo_a = ra > rb  # of equal merges the left one came first
            limit = np.where(undo_a, ra, rb + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word, as 32-bit numbers."""
        edges = self.index.edges(words)
        ends_with = np.full(int(edges.last[-1]) + 1, -1)
        begins = np.zeros(len(ends_with), np.int64)
        word_start = np.zeros(len(ends_with), bool)
        word_start[edges.first] = True
        for step in edges.steps():
            start, end, piece = edges.start[step], edges.end[step], edges.piece[step]
            fits = word_start[start] | (piece < 0)
            rest = np.flatnonzero(~fits)
            fits[rest] = self.may_follow(ends_with[start[rest]], piece[rest])
            ends_with[end[fits]], begins[end[fits]] = piece[fits], start[fits]
        place, word = edges.last.copy(), np.arange(len(words))
        found = []
        while len(word):
            found.append((word, place, ends_with[place], begins[place]))
            place = begins[place]
            on = place > edges.first[word]
            word, place = word[on], place[on]
        word, place, piece, start = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(place)
        word, piece, start = word[order], piece[order], start[order]
        ids, cuts = piece.astype("<i4").tobytes(), [0, *(4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()]
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        for w in np.unique(word[piece < 0]):  # characters outside the vocabulary are written as bytes
            own = slice(cuts[w] // 4, cuts[w + 1] // 4)
            chars = [words[w][s] for s in start[own] - edges.first[w]]
            spelled = [[p] if p >= 0 else [self.bytes[b] for b in c.encode("utf-8", "surrogatepass")] for p, c in zip(piece[own], chars, strict=True)]
            out[w] = np.array([i for ids in spelled for i in ids], "<i4").tobytes()
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, as the model's own library gives them; none for null and empty texts.

        The one difference: a text's own U+2581 characters are written as bytes, so they stay apart from spaces.
        """
        chunks = [CHUNK.findall(" " + t) if t else [] for t in texts]
        ids = self.words.of([c for own in chunks for c in own])
        return [np.frombuffer(b"".join(map(ids.__getitem__, own)), "<i4") for own in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` encode."""
        return b"".join(map(self.piece_bytes.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]

    @property
    def piece_bytes(self) -> list[bytes]:
        if not hasattr(self, "_piece_bytes"):
            own = {i: bytes([b]) for b, i in enumerate(self.bytes)}
            self._piece_bytes = [own.get(i, (p or "").encode()) for i, p in enumerate(self.pieces)]
        return self._piece_bytes


@lru_cache(maxsize=2)
def tokenizer(model: str) -> Tokenizer:
    return Tokenizer(model)


def encode_documents(docs: DataFrame, model: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """`docs` with `token_ids`, and `round_trip`: whether decoding them gives the text back (a null
    text counts as empty). Columns of these names are replaced, others stay as they are."""
    kept = [f for f in docs.schema if f.name not in ("token_ids", "round_trip") and (keep_text or f.name != text)]
    others = [f.name for f in kept]
    schema = StructType([*kept, StructField("token_ids", ArrayType(IntegerType())), StructField("round_trip", BooleanType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(model)
        for part in (p for b in batches for p in row_parts(b, text)):
            texts = part.column(text).to_pylist()
            ids = own.encode(texts)
            cuts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(ids)))
            right = pa.array([own.decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)])
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), lists, right], schema.names)

    return docs.select(*dict.fromkeys([*others, text])).mapInArrow(encoded, schema)
