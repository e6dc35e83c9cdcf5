"""Where the pieces of a vocabulary occur in a batch of words, by suffix array.

The words are concatenated, their suffixes sorted (as deep as the longest piece), and each
piece's occurrences found as one range of that order by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE = "▁"  # stands for a space in model files
#: Characters whose suffixes are sorted at once.
BATCH_CHARS = 300_000


def load_pieces(model: str) -> tuple[list[str | None], np.ndarray, list[int]]:
    """From a SentencePiece model file: each id's piece with plain spaces (None for control,
    unknown and byte pieces), each id's score, and the ids of the 256 byte pieces."""
    m = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(m.get_piece_size())
    plain = [None if m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i) else m.id_to_piece(i).replace(SPACE, " ") for i in ids]
    return plain, np.array([m.get_score(i) for i in ids]), [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


class Edges:
    """Piece occurrences in a batch, ordered by how far from their word's start they end.

    `start` and `end` are places in the concatenated words, one free place after each word; `piece` is
    -1 for a character that no piece covers alone. `first` and `last` bound each word.
    """

    def __init__(self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, lengths: np.ndarray):
        self.last = np.cumsum(lengths + 1) - 1
        self.first = self.last - lengths
        depth = end - np.repeat(self.first, lengths + 1)[start]
        order = np.argsort(depth * (int(self.last[-1]) + 2) + end)
        self.start, self.end, self.piece = start[order], end[order], piece[order]
        self.cuts = np.concatenate([[0], np.cumsum(np.bincount(depth, minlength=2)[1:])])

    def steps(self) -> Iterable[slice]:
        """The edges that end after one character of their word, after two, and so on."""
        return map(slice, self.cuts[:-1], self.cuts[1:])


def suffix_order(keys: np.ndarray) -> np.ndarray:
    """Order of suffixes given as rows of bytes: by their first eight, then the rest where those are equal."""
    words = keys.view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0])
    first = words[order, 0]
    same = first[1:] == first[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    some = order[tied]
    order[tied] = some[np.lexsort(words[some].T[::-1])]
    return order


class PieceIndex:
    def __init__(self, pieces: Sequence[str | None]):
        known = [(i, p) for i, p in enumerate(pieces) if p]
        chars = sorted({c for _, p in known for c in p})
        self.code = np.full(0x110000, len(chars) + 1, np.uint16)  # one code for all characters outside the vocabulary
        self.code[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.ids = np.array([i for i, _ in known])
        self.sizes = np.array([len(p) for _, p in known])
        self.width = -(-int(self.sizes.max()) // 8) * 8
        self.chars = np.zeros((len(known), self.width), np.uint16)
        for row, (_, p) in zip(self.chars, known, strict=True):
            row[: len(p)] = self._codes(p)
        single = {p for _, p in known if len(p) == 1}
        self.alone = np.array([False, *(c in single for c in chars), False])

    def _codes(self, text: str) -> np.ndarray:
        return self.code[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def edges(self, words: list[str]) -> Edges:
        """All occurrences of all pieces in non-empty words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = self._codes("\0".join(words) + "\0")
        codes[np.cumsum(lengths + 1) - 1] = 0
        # Codes of this batch's own alphabet mostly take one byte; pieces with other characters cannot occur.
        used = np.zeros(len(self.alone), bool)
        used[codes] = used[0] = True
        kind = np.dtype("u1" if used.sum() < 255 else ">u2")
        local = np.where(used, np.cumsum(used) - 1, 0).astype(kind)
        here = np.flatnonzero(used[self.chars].all(axis=1))
        sizes, low = self.sizes[here], local[self.chars[here]]
        high = np.where(np.arange(self.width) < sizes[:, None], low, np.iinfo(kind).max).astype(kind)
        padded = np.concatenate([local[codes], np.zeros(self.width, kind)]).astype(kind)
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[: len(codes)])
        order = suffix_order(suffixes)
        as_text = f"S{kind.itemsize * self.width}"
        ordered = suffixes.view(as_text).ravel()[order]
        low = np.searchsorted(ordered, low.view(as_text).ravel())
        counts = np.searchsorted(ordered, high.view(as_text).ravel(), "right") - low
        start = order[np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)]
        lone = np.flatnonzero(~self.alone[codes] & (codes > 0))
        return Edges(
            np.concatenate([start, lone]),
            np.concatenate([start + np.repeat(sizes, counts), lone + 1]),
            np.concatenate([np.repeat(self.ids[here], counts), np.full(len(lone), -1)]),
            lengths,
        )


class Remembered(dict):
    """Values of remembered words; those of the latest other words stand in `others`."""

    others: dict[str, object] = {}

    def __missing__(self, word: str) -> object:
        return self.others[word]


class WordTable:
    """Values computed once per distinct word. The first `room` words are remembered; frequent words are among them.

    `compute` takes distinct words of about `BATCH_CHARS` characters together and returns one value per word.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence], room: int = 250_000):
        self.compute, self.room = compute, room
        self.known = Remembered()

    def of(self, words: list[str]) -> dict[str, object]:
        """A mapping that gives the value of each of these words until the next call."""
        new = list({w for w in words if w not in self.known})
        values: dict[str, object] = {}
        at = 0
        while at < len(new):
            size, end = 0, at
            while end < len(new) and (end == at or size + len(new[end]) < BATCH_CHARS):
                size += len(new[end])
                end += 1
            values.update(zip(new[at:end], self.compute(new[at:end]), strict=True))
            at = end
        if len(self.known) + len(new) <= self.room:
            self.known.update(values)
        else:
            self.known.others = values
        return self.known


def in_parts(texts: Iterable[str | None], chars: int = 2 * BATCH_CHARS) -> Iterable[list[str | None]]:
    """Consecutive texts in lists of about `chars` characters, so that memory is bounded by the longest text."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def row_parts(batch: pa.RecordBatch, text: str, size: int = 2 * BATCH_CHARS) -> Iterable[pa.RecordBatch]:
    """The rows of a batch in parts of about `size` bytes of text, so that what is made of a part stays small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end
