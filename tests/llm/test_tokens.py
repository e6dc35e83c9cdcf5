import os
import random

import sentencepiece

from lodgeflow.llm.tokens import encode_documents, tokenizer


def test_same_ids_as_the_models_own_library(tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    own, library, rng = tokenizer(model), sentencepiece.SentencePieceProcessor(model_file=model), random.Random(7)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    chars = "  \n\teaotinsrhldABC.,-'\"(){}=#/*0123éüñßж漢😀\r\0"
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))) for _ in range(5000)]
    texts += ["".join(rng.choice(chars) for _ in range(rng.randint(0, 40))) for _ in range(5000)]
    texts += ["", " ", "a" * 5000, " " * 300, "ﬁ Ⅷ", "word " * 100_000]
    ids = own.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert [own.decode(x) for x in ids] == texts


def test_odd_rows(spark, tokenizer_dir):
    rows = [(1, None, "x"), (1, "", "x"), (None, "a ▁ b", "x"), (2, " a  b ", None), (2, " a  b ", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = encode_documents(frame, os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    assert got.columns == ["doc_id", "text", "token_ids", "round_trip"]
    assert [len(r["token_ids"]) > 0 for r in got.collect()] == [False, False, True, True, True] and all(r["round_trip"] for r in got.collect())
    assert encode_documents(frame.limit(0), os.path.join(tokenizer_dir, "piece_bpe_32k.model")).count() == 0
