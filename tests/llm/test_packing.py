import os
import zlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgeflow.llm import packing
from lodgeflow.llm.packing import best_fit, least_sequences, pack_documents, pack_pieces, piece_cuts, token_ids


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


def sequences(rows):
    """Pieces by sequence, each checked to be gapless from 0."""
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    return held


def fewest(lengths, size):
    """Smallest number of sequences, by trying all ways."""

    def place(rest, rooms, best):
        if len(rooms) >= best or not rest:
            return min(best, len(rooms))
        for i, room in enumerate(rooms):
            if room >= rest[0] and room not in rooms[:i]:
                best = place(rest[1:], [*rooms[:i], room - rest[0], *rooms[i + 1 :]], best)
        return place(rest[1:], [*rooms, size - rest[0]], best)

    return place(sorted(lengths, reverse=True), [], len(lengths) + 1)


def test_bound_is_never_above_the_fewest_sequences():
    rng = np.random.default_rng(1)
    tight = 0
    for _ in range(150):
        size = int(rng.integers(5, 25))
        lengths = rng.integers(1, size + 1, rng.integers(1, 10)).tolist()
        bound, least = least_sequences(np.bincount(lengths, minlength=size + 1)), fewest(lengths, size)
        assert bound <= least <= len(best_fit(sorted(lengths, reverse=True), size)[2])
        tight += -(-bound.numerator // bound.denominator) == least
    assert tight > 120
    # Three pieces of over half a sequence each, where the sum alone would allow two.
    assert least_sequences(np.bincount([6, 6, 6], minlength=11)) == 3
    assert least_sequences(np.bincount([4, 4, 4, 4, 4], minlength=11)) == Fraction(5, 2)


def test_ids_and_pieces_of_odd_documents(spark, tokenizer_dir, ranks):
    texts = ["", None, "One word", "ends <|endoftext|> here", "café 漢字 🙂\r\n\t x  y", "a b " * 700, "z" * 5000, " " * 3000, None, "One word"]
    rows = [(i if i != 8 else None, t, "x", i) for i, t in enumerate(texts)] + [(2, "One word", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, offset int")
    got = pack_documents(docs, ranks, size=64).collect()
    own = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    want = []
    for key, t, *_ in rows:
        ids = [*own.encode(t or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)] if len(ids) > 64 else [0, len(ids)]
        want += [(key, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    total = sum(r[3] for r in want)
    assert len(sequences(got)) == -(-total // 64) and all(sum(n for _, n in s) <= 64 for s in sequences(got).values())
    assert pack_documents(docs.limit(0), ranks).count() == 0
    assert pack_documents(docs.select("doc_id", "text").where("text is null"), ranks).count() == 2


def test_exchange_closes_the_gaps_between_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 40)
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 60, 1500).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = pack_pieces(pieces, 100).collect()
    assert sorted((r["doc_id"], r["length"]) for r in got) == list(enumerate(lengths))
    alone = sum(len(best_fit(sorted(lengths[i : i + 40], reverse=True), 100)[2]) for i in range(0, 1500, 40))
    assert len(sequences(got)) <= 1.01 * -(-sum(lengths) // 100) < 0.97 * alone


def test_long_texts_are_encoded_in_parts(ranks, monkeypatch):
    text = "Some words, 12 of them;  don't stop.\n\nNext line " * 200
    whole = token_ids(text, ranks)
    monkeypatch.setattr(packing, "PART_CHARS", 100)
    assert token_ids(text, ranks).tolist() == whole.tolist()
    assert [piece_cuts(n, 10) for n in (1, 10, 11, 25)] == [[0, 1], [0, 10], [0, 1, 11], [0, 5, 15, 25]]
