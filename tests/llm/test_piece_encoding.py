"""Piece encoding against the sentencepiece library."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from meterwise.llm.piece_encoding import PieceCodec, encode_and_decode, model_path

ODD = [None, "", " ", "  two  spaces ", "\n\n a\tb\r\n", "東京タワー 🎉🎉", "▁x ▁", "<s> </s> <unk> <0x0A>", "\x00a", "àé a.b,c", " " * 40 + "a",
       "x" * 5000, "ab" * 3000, "the_quick_brown." * 9, "one two", "one two"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


def test_whole_texts_equal_the_library(spark, library):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices("abcdetins  \n\t.,▁éß東01_ ", k=draw.randint(0, 80))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    rows = encode_and_decode(docs).collect()
    assert len(rows) == len(texts) and all(r.agrees for r in rows)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == expected and row.decoded == library.decode(expected)
    assert encode_and_decode(docs.limit(0)).count() == 0


def test_list_and_heap_agendas_merge_alike(library):
    codec, draw = PieceCodec(library), random.Random(2)
    for _ in range(500):
        word = "".join(draw.choices("aabcdeinst▁.0", k=draw.randint(1, 50)))
        assert codec.merge(word) == codec.merge_long(word)


def test_the_check_finds_differing_words(library, monkeypatch):
    monkeypatch.setattr(PieceCodec, "merge", lambda self, word: list(word))
    codec = PieceCodec(library)
    codec.encode("the house")
    assert not codec.agrees()
