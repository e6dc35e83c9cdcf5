"""Packs documents into as few token sequences of a fixed size as it can, and proves how good the packing is.

Every task packs its share of the pieces by best-fit decreasing: longest first, each into the sequence
that it fills best. Dual feasible functions turn the lengths into a bound that no packing can go below.
Where a task's sequences outnumber its bound, the emptiest of them, as many as the gap, are opened again.
Their pieces are exchanged: dealt out over fewer tasks and packed anew, until one task holds what is left.
Only piece lengths move between tasks, never texts.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import store_reliably

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: A place between a word and the space before the next, where a long text can be cut without changing its ids.
BREAK = re.compile(r"(?<=\w)(?= \w)")
#: Characters encoded at once.
PART_CHARS = 4_000_000
#: Pieces that one task packs.
TASK_PIECES = 100_000
PIECES = "doc_id {key}, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level BPE of a file of base64 tokens and their ranks; the first free id ends a text."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, Path(ranks).read_text().splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(text: str | None, ranks: str) -> np.ndarray:
    """Ids of a whole text, encoded in parts where it is very long."""
    text, own, at, ids = text or "", encoding(ranks), 0, []
    while len(text) - at > PART_CHARS:
        cut = BREAK.search(text, at + PART_CHARS)
        if cut is None:
            break
        ids.append(own.encode_to_numpy(text[at : cut.start()], allowed_special="all"))
        at = cut.start()
    ids.append(own.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(ids)


def piece_cuts(length: int, size: int) -> list[int]:
    """Where a document's pieces begin, and its end: all pieces but the first have `size` tokens."""
    return [0, *range((length - 1) % size + 1, length + 1, size)]


def token_pieces(docs: DataFrame, ranks: str, size: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids, closed by `end_id` and cut where longer than `size`: `doc_id`, `piece` (from 0),
    `start`, `length` and `ids_crc32` (of the ids as little-endian 32-bit numbers)."""
    read = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = PIECES.format(key=read.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, t in enumerate(batch.column("text")):
                ids = np.append(token_ids(t.as_py(), ranks), end_id).astype("<u4")
                cuts = piece_cuts(len(ids), size)
                rows += [(row, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            row, piece, start, length, crc = (np.array(x) for x in zip(*rows, strict=True)) if rows else [np.zeros(0, np.int64)] * 5
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return read.mapInArrow(cut, schema)


def least_sequences(counts: np.ndarray, divisions: int = 24) -> Fraction:
    """A number of sequences that no packing goes below; `counts[n]` pieces have n tokens, and the last n fills a sequence.

    A dual feasible function weighs each length so that no full sequence weighs more than 1. Of two families
    the best combination counts: lengths beyond a threshold weigh 1 and those that fit beside them nothing, and
    a length weighs as many k-ths as it holds (k + 1)-ths of a sequence.
    """
    size = len(counts) - 1
    lengths, small = np.arange(size + 1), np.arange(1, size // 2 + 1)
    number = np.cumsum(counts)
    best = Fraction(0)
    for k in range(divisions + 1):
        shares = (k + 1) * lengths
        whole = max(k, 1) * size
        weights = np.where(shares % size == 0, k * lengths, shares // size * size) if k else lengths
        weighed = np.cumsum(counts * weights)
        between = weighed[size - small] - weighed[small - 1]
        most = max(int((whole * (number[-1] - number[size - small]) + between).max(initial=0)), int(weighed[-1]))
        best = max(best, Fraction(most, whole))
    return best


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of each piece, given longest first, and the room left in each sequence."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit n is set while some sequence has room for exactly n tokens
    sequences, offsets, left = [], [], []
    for n in lengths:
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = size, len(left)
            left.append(size)
        sequences.append(sequence)
        offsets.append(size - room)
        room -= n
        left[sequence] = room
        if room:
            by_room[room].append(sequence)
            rooms |= 1 << room
    return sequences, offsets, left


def _pack_share(pieces: pa.Table, size: int, first: int, last: bool) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    lengths = pieces["length"].to_numpy()
    sequences, offsets, left = best_fit(lengths.tolist(), size)
    gap = len(left) - least_sequences(np.bincount(lengths, minlength=size + 1))
    reopened = np.zeros(len(left), bool)
    if not last:
        reopened[np.argsort(-np.array(left), kind="stable")[: -(-gap.numerator // gap.denominator)]] = True
    new = {"sequence_id": np.array(sequences) + first, "offset": np.array(offsets), "proven": np.full(len(lengths), gap < 1), "reopened": reopened[sequences]}
    for name, column in new.items():
        pieces = pieces.append_column(name, pa.array(column))
    return pieces


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """`pieces` (see `token_pieces`) with `sequence_id`, `offset` (its place there, without gaps from 0) and `proven`:
    whether the task that packed it last could not have used fewer sequences for its share."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, proven boolean, reopened boolean"
    open_pieces, packed = store_reliably(pieces, "pieces"), []
    while not packed or open_pieces is not None:
        tasks = -(-open_pieces.count() // TASK_PIECES) or 1
        first = len(packed) << 56

        def pack(batches: Iterator[pa.RecordBatch], first: int = first, last: bool = tasks == 1) -> Iterator[pa.RecordBatch]:
            own = [b for b in batches if b.num_rows]
            if own:
                yield from _pack_share(pa.Table.from_batches(own), size, first + (TaskContext.get().partitionId() << 32), last).to_batches()

        done = store_reliably(open_pieces.repartition(tasks).mapInArrow(pack, schema), "packed")
        packed.append(done.where("not reopened").drop("reopened"))
        open_pieces = done.where("reopened").select(pieces.columns) if tasks > 1 else None
    return reduce(DataFrame.unionByName, packed)


def pack_documents(docs: DataFrame, ranks: str, size: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as pieces of token sequences: the columns of `token_pieces` and `pack_pieces`.

    A null text counts as empty, so it is one piece that holds only `end_id`. Rows that repeat a key, or have
    none, are documents of their own. Other columns take no part. An empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, ranks, size, end_id, key, text), size)
