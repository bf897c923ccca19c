"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tradeshare.llm import lexical_ranking as module
from tradeshare.llm.lexical_ranking import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank int"
ITEMS = "item_id int, text string, doc_id string"


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs]
    docs = [(i, t) for i, t in docs if t]
    n_docs, length = len(docs), sum(len(t) for _, t in docs)
    holders = Counter(t for _, words in docs for t in set(words))
    out = []
    for item, text in items:
        scores = []
        for doc_id, words in docs:
            m, score = 100 - 25 + 25 * len(words) * n_docs // length, 0
            for t in terms(text):
                tf, df = words.count(t), holders[t]
                if tf:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, docs, items, k):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], DOCS)
    items = spark.createDataFrame([(i, t, "clash") for i, t in items], ITEMS)
    return sorted(tuple(r) for r in ranked_search(docs, items, k).collect())


def made_up(rng, n, words):
    vocabulary = [*"abcdefghij", "Ärger", "été", "ÉTÉ", "한국", "K9", "k9", "x_y", "don't"]
    return [(i, " ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.choice(words)))) for i in range(n)]


def test_equals_scoring_all_documents(spark):
    rng = random.Random(5)
    docs = made_up(rng, 400, [1, 3, 3, 20, 60]) + [(400, None), (401, ""), (402, "?! \x7f"), (403, "a " * 20_000), (404, "K9\x00k9")]
    docs += [(500 + i, "b c d K9") for i in range(50)]  # ties beyond k
    items = made_up(rng, 12, [2, 8, 30]) + [(12, None), (13, "unknown words"), (14, "한국 한국 k9")]
    assert found(spark, docs, items, 7) == plain(docs, items, 7)


def test_probe_and_blocks_change_nothing(spark, monkeypatch):
    rng = random.Random(6)
    docs, items = made_up(rng, 300, [2, 5, 9]), made_up(rng, 20, [3, 6])
    want = plain(docs, items, 5)
    monkeypatch.setattr(module, "PROBE_ROWS", 40)
    monkeypatch.setattr(module, "BLOCK_ITEMS", 8)
    assert found(spark, docs, items, 5) == want


def test_repeated_rows_and_missing_ids(spark):
    docs = [(3, "a b"), (3, "a b"), (None, "a b"), (4, "c d"), (5, "e f g")]
    got = found(spark, docs, [(1, "a"), (1, "a"), (None, "a"), (2, "c"), (2, "e")], 9)
    assert [r[:3] for r in got] == [(1, 1, 3), (1, 2, 3), (2, 1, 4), (2, 2, 5)]


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 3) == [] == found(spark, [(1, "a")], [], 3)
