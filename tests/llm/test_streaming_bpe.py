"""Streamed encoding and decoding against the tokenizers library, with invented texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import streaming_bpe as bpe

dice = random.Random(5)
TEXTS = [
    None,
    "",
    " ",
    "It's they'll  don't\n\n 'sure  \t x 12 345½ Ⅻ\x1c\x1d a b　c",
    "end<|endoftext|> next  <|endoftext|><|endoftext| >'s<|endof",
    "Ärger über Straßen, 东京都に住む人々、Привет мир! 😀👩‍👩‍👧 é",
    "a" * 5000 + " " * 5000 + "-" * 3000 + "=" * 999 + "\n" * 4000 + "x" + "9" * 2000,
    "".join(dice.choice("guaranteeing ") for _ in range(20_000)),
    "".join(dice.choice("etaoinshrdlu") for _ in range(30_000)),
    " guaranteeinging" * 700 + "antidisestablishment" * 700,
    "".join(chr(dice.choice([dice.randrange(1, 0x250), dice.randrange(0x4E00, 0x4F00), 0x1F600])) for _ in range(5000)),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path) -> bpe.Vocabulary:
    with open(path, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


def test_ids_and_texts_match_the_library(spark, path):
    plain = Tokenizer.from_file(path)
    rows = [(i, text, b"x") for i, text in enumerate(TEXTS)]
    encoded = bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids binary"), path)
    found = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in bpe.decode_ids(encoded, path).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, plain.decode(ids, skip_special_tokens=False)), i


@pytest.mark.parametrize("size", [1, 7, 100, 1500])
def test_pieces_of_any_size_give_the_same_ids(monkeypatch, path, vocabulary, size):
    monkeypatch.setattr(bpe, "PIECE", size)
    plain = Tokenizer.from_file(path)
    for text in filter(None, TEXTS):
        text = text[: 3000 * min(size, 10)]
        encoder, ids = bpe.Encoder(vocabulary), []
        for at in range(0, len(text), size):
            ids += encoder.feed(text[at : at + size], at + size >= len(text))
            # Two pieces, and what looked like the beginning of an added token.
            assert len(encoder.rest) <= 2 * size + 16 and (not encoder.run or len(encoder.run[0].rest) <= vocabulary.window)
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_characters_split_between_pieces_and_broken_ones(vocabulary):
    ids = [np.array([vocabulary.single[b]]) for b in "é😀".encode() + b"\xe4\xb8a\xff"]
    assert "".join(bpe.decode_pieces(ids, vocabulary.tokens)) == "é😀�a�"


def test_lookahead_of_a_chain_of_merges():
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([(b"c", b"d")]) == 1
    # Whether d follows abc decides the whole string: "abcd" becomes a, b, cd or ab, c.
    assert bpe.sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    with pytest.raises(ValueError):
        bpe.sufficient_lookahead([(b"ab", b"c")])


def test_no_documents(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert not bpe.decode_ids(bpe.encode_texts(none, path), path).collect()
