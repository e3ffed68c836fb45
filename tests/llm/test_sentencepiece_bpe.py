"""Ids and decoded texts against the sentencepiece library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from clubops.llm.sentencepiece_bpe import PieceModel, token_digests, tokenize
from tests.llm.corpus import documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = [
    "", " ", "  a  b ", "a\nb\tc", "▁x", "é ﬁ", "\x00a", "<s> </s> <unk>", "<0x41>", "\n\n \n",
    "a   b" + " " * 70 + "c", "中文字", "\U0001f600\U0001f600 ok", "a" * 5000, "ab" * 3000, " " * 1000,
    "1234567 89", " x y", "�", "the " * 300, "\r\n", "x" * 199 + " " + "y" * 201,
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    with open(PATH, "rb") as file:
        return PieceModel(file.read())


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def noise(rng: random.Random) -> str:
    kinds = ["ab", "the and ing", "  \n\t", "0123456789", "éñüß", "中文", "\U0001f600▁", "{}[]()/=;"]
    return "".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 300)))


def test_ids_and_texts_equal_the_library(model, library):
    rng = random.Random(5)
    texts = ODD + [noise(rng) for _ in range(400)] + [sentence(rng, 50) for _ in range(100)]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text[:80]
        assert model.decode(ids) == library.decode(ids.tolist()) == text.replace("▁", " ")


def test_any_ids_decode_like_the_library(model, library):
    rng = np.random.default_rng(6)
    for _ in range(500):
        ids = rng.integers(3, 400, rng.integers(1, 30)).astype(np.int32)
        assert model.decode(ids) == library.decode(ids.tolist())


def test_every_row_is_returned(spark, library):
    docs = documents(spark, [(1, None), (2, ""), (3, "some text"), (3, "some text"), (None, "x")])
    rows = tokenize(docs.selectExpr("*", "1 AS id", "2 AS ids"), PATH).collect()
    found = sorted(((r.doc_id, r.ids, r.decoded) for r in rows), key=str)
    some = library.encode("some text")
    assert found == [(1, [], ""), (2, [], ""), (3, some, "some text"), (3, some, "some text"), (None, library.encode("x"), "x")]
    assert tokenize(documents(spark, []), PATH).collect() == []


def test_digests(spark):
    row = token_digests(tokenize(documents(spark, [(1, None)]), PATH)).first()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(row) == (1, 0, empty, empty)
