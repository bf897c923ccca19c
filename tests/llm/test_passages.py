"""Repeated passages against a direct search for every window."""

from __future__ import annotations

import random

from tradeshare.llm import passages
from tradeshare.llm.passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, start string, bucket long"


def plain(docs, window=13):
    words = {i: [w for w in (t or "").replace("\n", " ").split(" ") if w] for i, t in docs}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, ws in words.items():
        gone = {k + j for k in range(len(ws) - window + 1) if first[tuple(ws[k : k + window])] < i for j in range(window)}
        out[i] = (" ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone))
    return out


def made_up_docs(n, seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdé", k=3)) for _ in range(200)]
    shared = [" ".join(rng.choices(vocabulary, k=k)) for k in (12, 13, 14, 40)]
    docs = []
    for _ in range(n):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(20))) for _ in range(4)]
        parts.insert(2, rng.choice(shared) if rng.random() < 0.6 else "")
        docs.append("\n".join(parts))
    return docs + ["for " * 300, "for " * 40, "x for " * 30, None, "", docs[0], docs[3] * 2, "a " * 30_000]


def test_equals_direct_search(spark):
    docs = list(enumerate(made_up_docs(150, 2)))
    random.Random(1).shuffle(docs)
    got = drop_repeated_passages(spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], SCHEMA))
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in got.collect()} == plain(docs)


def test_busy_minimisers_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(passages, "BUSY_SHARE", 1_000_000)
    monkeypatch.setattr(passages, "WORDS_AT_ONCE", 90)
    docs = list(enumerate(made_up_docs(80, 9)))
    got = drop_repeated_passages(spark.createDataFrame([(i, t, None, None) for i, t in docs], SCHEMA))
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in got.collect()} == plain(docs)


def test_repeated_and_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(5, text, "", 0), (5, text, "", 0), (5, text + " x", "", 0), (None, None, None, None)], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect()) == [(0, 0, 0), (5, 20, 0), (5, 20, 0), (5, 21, 0)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
