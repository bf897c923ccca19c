"""Mixtures keep every document and meet their targets."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tradeshare.llm.mixture import read_mixture, temperature

SCHEMA = "doc_id long, text string, source string, tokens long"


def made_up_docs(sizes):
    rng = random.Random(1)
    return [(k, "w " * rng.randrange(1, 30), s, 0) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]


def words(docs):
    return Counter({s: sum(len(t.split()) for _, t, x, _ in docs if x == s) for s in {d[2] for d in docs}})


@pytest.mark.parametrize("limit", [1.0, 1.5, 2.0, 50.0])
def test_repetition_limit(spark, limit):
    docs = made_up_docs({"big": 3000, "middle": 800, None: 100, "small": 100})
    rows = read_mixture(spark.createDataFrame(docs, SCHEMA), limit).collect()
    times = Counter(r.doc_id for r in rows)
    assert set(times) == {d[0] for d in docs} and max(times.values()) <= math.ceil(limit)
    have, read = words(docs), Counter()
    for r in rows:
        read[r.source] += len(r.text.split())
    rate = {s: read[s] / have[s] for s in have}
    assert rate["big"] == 1 and all(1 <= x <= limit + 1e-9 for x in rate.values())
    power = 1 - math.log(min(limit, have["big"] / min(have.values()))) / math.log(have["big"] / min(have.values()))
    for s, n in have.items():  # the last reading misses its budget by less than a document
        assert abs(read[s] - n * (n / have["big"]) ** (power - 1)) < 31


def test_entropy_target(spark):
    shares = [0.7, 0.2, 0.1]
    sources = spark.createDataFrame([(s,) for s in shares], "share double")
    power = temperature(sources, entropy=1.0)
    weights = [s**power for s in shares]
    assert -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights) == pytest.approx(1.0, abs=1e-4)
    assert temperature(sources, entropy=2.0) == 0


def test_columns_with_any_names_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5, 6, 7), (2, "a", "t", 8, 9, 10)], "doc_id long, text string, source string, plan_full int, stop int, place int")
    read = read_mixture(docs, place="position")
    assert read.columns == [*docs.columns, "reading", "position"]
    assert {tuple(r)[:6] for r in read.collect()} == {tuple(r) for r in docs.collect()}


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "a", 0), (1, "", None, 0), (None, "x", "b", 0), (None, "x", "b", 0)], SCHEMA)
    assert read_mixture(docs).count() == 4
    assert read_mixture(docs.where("text IS NULL")).count() == 1
    assert read_mixture(docs.limit(0)).columns == [*docs.columns, "reading", "place"]
