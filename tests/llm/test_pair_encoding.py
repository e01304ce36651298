"""Byte-pair encoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import pair_encoding

PARTS = ["a", " ", "  ", "\n", "é", "😀", "the", " The", "ing", "'s", "'LL", "=====", "<|endoftext|>", "12", "\t", "\xa0", "\x1c",
         "aaaa", ".", "        ", "ñandú", "漢字", "́"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_encoder_equals_the_library_on_mixed_text(tokenizer_file, library, monkeypatch):
    monkeypatch.setattr(pair_encoding, "REMEMBERED", 50)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = pair_encoding.Vocabulary(file.read())
    encoder, table = pair_encoding.PairEncoder(vocabulary), pair_encoding.OffsetTable(vocabulary)
    choose = random.Random(3)
    texts = ["".join(choose.choices(PARTS, k=choose.randrange(30))) for _ in range(3000)]
    texts += ["a" * 50_000, "=" * 5001, "".join(choose.choices("abcde", k=20_000)), " " * 700]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert table.decode(ids).decode() == text


def test_whole_tables_come_back(spark, library):
    texts = [(1, None), (2, ""), (2, ""), (None, "It's  so\n"), (3, "x <|endoftext|> é" * 9), (4, "new words " * 30_000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts], "doc_id bigint, text string, ids int")
    rows = pair_encoding.decode_ids(pair_encoding.encode_texts(docs)).collect()
    got = sorted((str(r.doc_id), r.decoded, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert got == sorted((str(i), t or "", library.encode(t or "", add_special_tokens=False).ids) for i, t in texts)
    assert pair_encoding.encode_texts(docs.limit(0)).count() == 0


def test_ids_cut_within_a_character(spark, library):
    ids = library.encode("😀", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(1, np.array(ids, "<u4").tobytes()), (2, None)], "doc_id bigint, ids binary")
    got = {r.doc_id: r.decoded for r in pair_encoding.decode_ids(rows).collect()}
    assert got == {1: library.decode(ids, skip_special_tokens=False), 2: ""}


def test_other_kinds_of_tokenizers_are_refused():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        pair_encoding.Vocabulary(file.read())
