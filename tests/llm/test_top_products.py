"""Top-k search against scoring all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tradeshare.llm import top_products as module
from tradeshare.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<float>, rank string"


def plain(rows, k):
    ints = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, q in ints:
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=False)), j) for j, v in ints if j != i)[:k]
            out |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(scores)}
    return out


def check(spark, rows, k=10):
    got = top_products(spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA), F.col("vec_id") % 10 == 0, k)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, k)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE", 200)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, -0.25, 0.0, 0.125, 0.5]) for _ in range(6)]) for i in range(700)]  # many ties
    rows += [(700, None), (701, []), (702, [0.1, None]), (703, [math.nan] * 6), (704, [math.inf] * 6), (710, [1.0, 0.5]), (720, [1e6] * 6)]
    check(spark, rows)


def test_few_candidates_and_empty_table(spark):
    check(spark, [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, [0.5, -1.0])])
    check(spark, [(0, [1.0])])
    check(spark, [(1, [1.0])])


def test_repeated_ids(spark):
    rows = [(0, [1.0], ""), (0, [1.0], ""), (5, [2.0], ""), (5, [3.0], ""), (None, [9.0], "")]
    got = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, 3 * 1024**2), (0, 2, 5, 2 * 1024**2)]
