"""Ids and decoded texts against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tradeshare.llm.bpe import Codec, encode_documents, round_trip_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "Hello WORLD it's 12345", "aaaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|>a<|startoftext|>", "<|endoftext", "ΑΣ ΣΑΣ İx Ǆ ß", "한국어 텍스트", "日本語。漢字", "x́ é", "\u0000\u0085  b", "😀😀 👩‍👩‍👧", "Ꟍ \U00010d50 ١٢٣", "$$$&&&%%% ''' 'S 'Re", "x" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as file:
        return Codec(file.read())


def test_texts_equal_the_library(library, codec):
    rng = random.Random(3)
    syllables = ["th", "er", "tion", "an", "in", "a", "é", "ß", "sch", "ing", "1", "'s", " ", ".", "!!", "aa", "한"]
    for text in ODD + ["".join(rng.choices(syllables, k=rng.randrange(1, 60))) for _ in range(4000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids, text
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_digests_of_whole_table(spark, library, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = set()
    for row in docs.select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        want.add((row.doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert {tuple(r) for r in round_trip_digests(docs, PATH).collect()} == want


def test_null_repeated_and_clashing_columns(spark, library):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, ids string")
    got = encode_documents(docs, PATH, "doc_id").collect()
    ids = library.encode("a b", add_special_tokens=False).ids
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids) for r in got) == [(0, 0, []), (1, 2, ids), (1, 2, ids)]
    assert round_trip_digests(docs.limit(0), PATH).count() == 0
