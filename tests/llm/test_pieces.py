"""Piece ids against the model's own encoder."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from givesnap.llm import pieces

ODD = [
    "", None, "a  b", " a\n\tb ", "é ① ﬁ ½", "   ", "a​b", "x" * 50, "the    " + " " * 37 + "end", "日本語のテキスト 😀",
    "aaaaaaaa aaab   ", '"""doc""" ==== ' + "*" * 77, "representations.", "of " * 30_000, "q" * 20_000, "\0 nul",
]


def test_ids_equal_the_models_own(spark, data_root):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(2)
    mixed = ["".join(rng.choices("aeinst  .,=-*\n▁é中", k=rng.randrange(80))) for _ in range(2000)]
    texts = ODD + mixed + [r[0] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pieces.encode_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == model.encode(text), text[:80]
        assert r["decoded"] == text.replace("▁", " ")


def test_no_documents(spark):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merging_keeps_the_last_pair():
    ranks = {"a": (0, 0), "b": (1, 0), "ab": (2, 1), "aba": (3, 2)}
    assert pieces.merge_pairs("aba", ranks) == (["aba"], ("ab", "a"))
    assert pieces.merge_pairs("abab", ranks) == (["ab", "ab"], ("a", "b"))  # the better pair merges everywhere first


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no model folder is named")
def test_words_are_forgotten_when_too_many(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    encoder = pieces.Encoder(pieces.load_vocabulary(pieces.default_model()))
    first = encoder.encode(["one two three four five"]).to_pylist()
    assert encoder.encode(["one two three four five"]).to_pylist() == first and len(encoder.index) == 5
