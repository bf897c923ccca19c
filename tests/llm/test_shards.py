"""Shards are even, gapless, and keep linked rows together."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tradeshare.llm.shards import balanced_shards, cut_links, flows, propagate

SCHEMA = "doc_id long, text string, shard string, link long"


def placed(spark, texts, shards=16):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = balanced_shards(docs, F.xxhash64("text"), shards, size=F.length("text")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    where = defaultdict(Counter)
    for r in rows:
        where[texts[r.doc_id]][r.shard] += 1
    return where


def test_groups_stay_together(spark):
    rng = random.Random(0)
    texts = [f"single {i}" for i in range(900)] + [f"pair {i // 2}" for i in range(300)] + [f"group {i // 20}" for i in range(200)] + ["hot"] * 700
    rng.shuffle(texts)
    where = placed(spark, texts)
    assert all(len(c) == 1 for t, c in where.items() if t != "hot")
    assert len(where["hot"]) <= 9  # a shard holds 131 rows, so six are needed at least


def test_all_rows_linked(spark):
    placed(spark, ["same"] * 50)
    placed(spark, [f"pair {i // 2}" for i in range(130)])
    where = placed(spark, [f"pair {i // 2}" for i in range(4800)])
    assert sum(len(c) > 1 for c in where.values()) < 48  # 2250 pairs are split at the start, and no shard has room


def test_small_and_null_inputs(spark):
    placed(spark, [])
    placed(spark, ["a", None, "", None])


def test_propagation_cuts_fewer_links_within_quotas(spark):
    rng = random.Random(7)
    cells = [(g, s, rng.randrange(1, 5)) for g in range(60) for s in range(4) if rng.random() < 0.7]
    frame = spark.createDataFrame(cells, "link long, shard int, n long")
    quota = dict.fromkeys(range(4), 150 + max(sum(n for _, s, n in cells if s == k) for k in range(4)))
    after = propagate(frame, quota, 3)
    assert sum(r.n for r in after.collect()) == sum(n for *_, n in cells)
    assert all(r.n <= quota[r.shard] for r in after.groupBy("shard").agg(F.sum("n").alias("n")).collect())
    assert cut_links(after) < cut_links(frame) / 4


def test_full_shards_exchange_rows():
    wanted = {(0, 1): 5, (1, 2): 4, (2, 0): 9, (1, 0): 2, (3, 0): 7}
    allowed = flows(wanted, {0: 0, 1: 0, 2: 0, 3: 0})
    assert allowed[3, 0] == 0 and sum(allowed.values()) >= 14
    assert all(sum(n for (a, _), n in allowed.items() if a == s) == sum(n for (_, b), n in allowed.items() if b == s) for s in range(4))
    assert all(0 <= allowed[k] <= n for k, n in wanted.items())
    assert flows(wanted, {0: 3, 1: 0, 2: 0, 3: 0})[3, 0] <= 3


def test_pairs_meet_from_hashed_shards(spark):
    """Every row has a partner, so shards can only exchange rows."""
    rng = random.Random(8)
    place = [k % 16 for k in range(4800)]
    rng.shuffle(place)
    cells = Counter((k // 2, s) for k, s in enumerate(place))
    frame = spark.createDataFrame([(g, s, n) for (g, s), n in cells.items()], "link long, shard int, n long")
    after = propagate(frame, dict.fromkeys(range(16), 300), 1)
    assert cut_links(frame) > 2100 and cut_links(after) < 48
    assert all(r.n == 300 for r in after.groupBy("shard").agg(F.sum("n").alias("n")).collect())
